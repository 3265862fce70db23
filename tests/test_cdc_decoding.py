"""Tests for frame decoding, row images and routing keys. The malformed frames and payloads are synthetic."""

import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    timestamp_at,
    make_change_payload,
    make_data_frame,
    create_events_df,
    create_df,
    make_keepalive_frame,
    get_physical_plan,
    collect_sorted_rows,
)
from weirflow.plans.cdc import frames, routing, rows
from weirflow.plans.cdc.routing import KeyPolicy

LSN, LSN_TEXT = 2**32 + 255, "1/FF"


def collect_partition_keys(spark, payloads, policy=KeyPolicy()):
    routed_df = routing.with_routing(
        create_events_df(spark, *((LSN, payload) for payload in payloads)), policy
    )
    return [
        key for _, key in collect_sorted_rows(routed_df.select("seq", "partition_key"))
    ]


def test_frames_decode_by_tag_and_length(spark):
    raw_frames = [
        make_data_frame(-2, b"\xff", 1, 1_250_000),
        make_keepalive_frame(7, 2**62, 1),
        b"",
        b"w" * 24,
        b"k" * 19,
        b"W" * 25,
    ]
    frames_df = create_df(
        spark,
        "replication_frames",
        [(seq, "a", timestamp_at(0), frame) for seq, frame in enumerate(raw_frames)],
    )

    assert collect_sorted_rows(frames.decode(frames_df).drop("slot")) == [
        (
            0,
            "data",
            None,
            1,
            -2,
            datetime(2000, 1, 1, 0, 0, 1, 250_000, tzinfo=UTC),
            None,
            b"\xff",
        ),
        (1, "keepalive", None, None, 7, None, True, None),
        (3, "error", "too_short", *[None] * 5),
        (4, "error", "bad_size", *[None] * 5),
        (5, "error", "unknown_tag", *[None] * 5),
    ]


def test_routes_by_primary_key_when_any_key_column_is_present(spark):
    max_length_id = "ü" * (routing.MAX_KEY_LENGTH - len("public.orders:id="))
    expected = {
        make_change_payload("I", {"id": 42, "status": "new"})
        + b"\n": "public.orders:id=42",
        make_change_payload("D", old={"id": 7}): "public.orders:id=7",
        make_change_payload("U", {"id": 8}, {"id": 7}): "public.orders:id=8",
        make_change_payload(
            "I", {"b": True, "a": "true", "c": None}, pk="abcd"
        ): "public.orders:a=true|b=True",
        make_change_payload(
            "I", {"id": max_length_id}
        ): f"public.orders:id={max_length_id}",
        make_change_payload("I", {"id": max_length_id + "!"}): hashlib.sha256(
            f"public.orders:id={max_length_id}!".encode()
        ).hexdigest(),
        make_change_payload("U", {"id": None}, {"id": 7}): LSN_TEXT,
        make_change_payload("I", {"id": "\x7f"}).replace(b"\x7f", b"\xff"): LSN_TEXT,
        b"not json": LSN_TEXT,
    }

    assert collect_partition_keys(spark, expected) == list(expected.values())


def test_fallback_mode_ignores_the_primary_key(spark):
    payloads = [make_change_payload("I", {"id": 1}), b'{"table":"t"}', b"{}"]

    assert collect_partition_keys(spark, payloads, KeyPolicy("fallback", "table")) == [
        "public.orders",
        "unknown.t",
        LSN_TEXT,
    ]
    assert collect_partition_keys(
        spark, payloads, KeyPolicy("primary_key", "static", "all")
    ) == ["public.orders:id=1", "all", "all"]


@pytest.mark.parametrize(
    "settings",
    [("random", "lsn", None), ("fallback", "hash", None), ("fallback", "static", "")],
)
def test_rejects_invalid_key_policies(settings):
    with pytest.raises(ValueError):
        KeyPolicy(*settings)


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = F.expr(
        "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 99 = 1 THEN 'everywhere' WHEN id < 500 THEN 'early' "
        "WHEN id >= 29800 THEN 'lukewarm' ELSE string(id) END"
    )
    records_df = spark.range(30_000, numPartitions=9).select(
        key_expr.alias("partition_key")
    )
    exact_counts = dict(
        collect_sorted_rows(records_df.groupBy("partition_key").count())
    )

    hot_keys = collect_sorted_rows(routing.find_hot_keys(records_df, share=0.01))

    assert [(key, total) for key, _, total in hot_keys] == [
        (key, 30_000) for key in ("early", "everywhere", "third")
    ]
    assert all(
        0 <= estimate - exact_counts[key] <= 150 for key, estimate, _ in hot_keys
    )
    assert routing.find_hot_keys(records_df.filter("partition_key = ''")).isEmpty()


def test_preserves_numeric_precision_and_string_values(spark):
    long_number = "1234567890" * 8
    expected = {
        "1.50": "1.5",
        "100.00": "100",
        "0.00000001": "0.00000001",
        "1e23": "1" + "0" * 23,
        "-1.25E-7": "-0.000000125",
        long_number: long_number,
        f"0.{long_number}": f"0.{long_number[:-1]}",
        r'"\"value\":1e3"': '"value":1e3',
        r'"{\"number_literal\":\"1e3\"}"': '{"number_literal":"1e3"}',
        "null": None,
    }
    events_df = create_events_df(
        spark,
        *(
            (0, f'{{"columns":[{{"name":"n","value": {value}}}]}}'.encode())
            for value in expected
        ),
    )

    assert [
        text
        for _, text in collect_sorted_rows(
            rows.unfold(events_df).select("seq", "column_value")
        )
    ] == list(expected.values())


def test_payload_is_parsed_once_regardless_of_filters(spark):
    changes_df = rows.extract_keyed_changes(
        create_events_df(spark, (1, make_change_payload("I", {"id": 1}))),
        "public.orders",
    )

    assert (
        get_physical_plan(
            changes_df.filter("row_key != '' AND moved_from IS NULL")
        ).count("parseJson")
        == 1
    )
