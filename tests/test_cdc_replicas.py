"""Tests for CDC replicas with out-of-order events, duplicate events and schema evolution."""

import json
import re
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import (
    StreamingSource,
    timestamp_at,
    make_change_payload,
    make_data_frame,
    create_events_df,
    collect_sorted_rows,
    fetch_sql_rows,
)
from weirflow.plans.cdc import frames, history, queries, replicas, routing, rows, sql
from weirflow.plans.cdc.replicas import Replica
from weirflow.plans.cdc.typed_replicas import TypedReplicas
from weirflow.sources.inputs import load
from weirflow.sources.tables import Table
from weirflow.streaming.runner import await_query


def test_stale_change_does_not_restore_deleted_or_rekeyed_row(spark, tmp_path, once):
    source = StreamingSource(spark, tmp_path / "in", "replication_frames")
    replica = Replica(Table(spark, f"{tmp_path}/out"))
    newer_changes = [
        (30, make_change_payload("D", old={"id": 1})),
        (40, make_change_payload("U", {"id": 3, "note": None}, {"id": 2})),
    ]
    older_changes = [
        (10, make_change_payload("I", {"id": 1})),
        (20, make_change_payload("I", {"id": 2})),
        (25, make_change_payload("I", {"id": 4})),
    ]

    for offset, changes in ((0, newer_changes), (10, older_changes + newer_changes)):
        source.add(
            *(
                (offset + seq, "a", timestamp_at(0), make_data_frame(*event))
                for seq, event in enumerate(changes)
            )
        )
        await_query(replica.follow(frames.events(source.table.stream()), once))

    assert collect_sorted_rows(replica.read().select("lsn", "row_text")) == [
        (25, "id=4"),
        (40, "id=3|note"),
    ]


def test_catch_up_is_idempotent(spark, tmp_path):
    replica = Replica(Table(spark, str(tmp_path)))
    replica.apply(
        create_events_df(
            spark, *((key, make_change_payload("I", {"id": key})) for key in (1, 2, 3))
        )
    )
    events_df = create_events_df(
        spark,
        (0, make_change_payload("D", old={"id": 1})),
        (4, make_change_payload("D", old={"id": 2})),
        (5, make_change_payload("U", {"id": 3})),
        (6, make_change_payload("I", {"id": 9})),
    )

    net_changes_df = replica.catch_up(events_df).select("row_key", "merge_action")

    assert collect_sorted_rows(net_changes_df) == [
        ("id=2", "deleted"),
        ("id=9", "inserted"),
    ]
    assert replica.catch_up(events_df).isEmpty()
    assert collect_sorted_rows(replica.read().select("row_key", "lsn")) == [
        ("id=1", 1),
        ("id=3", 5),
        ("id=9", 6),
    ]


def test_key_lineage_follows_reused_key_and_stops_at_insert(spark):
    key_updates = [
        make_change_payload("U", {"id": new}, {"id": old})
        for old, new in ("ab", "ba", "ab", "bc")
    ]
    change_log = [
        *key_updates[:3],
        make_change_payload("I", {"id": "b"}),
        key_updates[3],
    ]

    lineage_df = history.build_key_lineage(
        create_events_df(spark, *enumerate(change_log), (0, key_updates[0]))
    )

    origins = collect_sorted_rows(lineage_df.select("seq", "origin_key", "hop_count"))
    assert origins == [(1, "id=a", 1), (2, "id=a", 2), (3, "id=a", 3), (5, "id=b", 1)]


def test_typed_replicas_add_columns_and_rescue_incompatible_values(spark, tmp_path):
    typed_replicas = TypedReplicas(spark, str(tmp_path))
    first_batch = [
        make_change_payload("I", {"id": key, "total": 1.5}) for key in (1, 2, 3)
    ] + [make_change_payload("I", {"id": "x"}, table="Orders")]
    second_batch = [
        make_change_payload("D", old={"id": 2}),
        make_change_payload(
            "U", {"id": 3, "total": 1e-13, "is paid": True, "_lsn": 5, "ID": 6}
        ),
    ]

    typed_replicas.apply(create_events_df(spark, *enumerate(first_batch)))
    typed_replicas.apply(
        create_events_df(spark, *enumerate(first_batch + second_batch))
    )
    rows_before_compaction = collect_sorted_rows(typed_replicas.listing())
    typed_replicas.compact()

    assert collect_sorted_rows(typed_replicas.listing()) == rows_before_compaction
    assert typed_replicas.catalog() == {
        "public.Orders": {"id": "string"},
        "public.orders": {
            "id": "bigint",
            "is paid": "boolean",
            "total": "decimal(38,12)",
        },
    }
    assert collect_sorted_rows(
        typed_replicas.read_all()["public.orders"].select(
            "id", "total", "is paid", "_rescued"
        )
    ) == [
        (1, Decimal("1.5"), None, []),
        (3, None, True, [("ID", "6"), ("_lsn", "5"), ("total", "0.0000000000001")]),
    ]


def test_typed_replicas_ignore_type_modifiers_and_rescue_double_overflow(
    spark, tmp_path
):
    payload = make_change_payload(
        "I", {"id": 1, "at": "2024-01-10", "level": 1.5}
    ).replace(b"1.5", b"1e400")
    payload = payload.replace(b"text", b"timestamp(6) with time zone").replace(
        b"numeric", b"double precision"
    )
    typed_replicas = TypedReplicas(spark, str(tmp_path))

    typed_replicas.apply(create_events_df(spark, (1, payload)))

    actual_df = typed_replicas.read_all()["public.orders"].select(
        "at", "level", "_rescued"
    )
    assert collect_sorted_rows(actual_df) == [
        (timestamp_at(0), None, [("level", "1" + "0" * 400)])
    ]


def test_typed_replicas_match_untyped_replica_rows_and_values(spark, data_dir, duck):
    def format_column_pairs(row_json):
        values = json.loads(
            row_json, parse_float=lambda text: format(Decimal(text).normalize(), "f")
        )
        values |= values.pop("_rescued")
        return {f"{name}={value}" for name, value in values.items()}

    typed_rows = collect_sorted_rows(
        queries.typed_replicas(spark, data_dir).select(
            "slot", "table_name", "row_key", "lsn", "row_json"
        )
    )

    for row, expected in zip(
        typed_rows, fetch_sql_rows(duck, sql.REPLICA_ROWS), strict=True
    ):
        assert row[:4] == expected[:4]
        unmatched_text = f"|{expected[4]}|"
        for pair in format_column_pairs(row[4]):
            assert f"|{pair}|" in unmatched_text
            unmatched_text = unmatched_text.replace(f"|{pair}|", "|")
        assert "=" not in unmatched_text


def test_typed_replicas_match_untyped_replica_rows_across_migrations(
    spark, data_dir, duck
):
    expected = fetch_sql_rows(
        duck, sql.REPLICA_ROWS.replace("replication_frames", "migration_frames")
    )

    typed_df = queries.migrated_replicas(spark, data_dir).select(
        "slot", "table_name", "row_key", "lsn"
    )

    assert collect_sorted_rows(typed_df) == [row[:4] for row in expected]


def test_extreme_numbers_in_migration_frames_keep_full_precision(spark, data_dir):
    events_df = frames.events(load(spark, data_dir, "migration_frames"))
    payloads = dict(collect_sorted_rows(events_df.select("seq", "payload")))
    formatted_numbers = []

    for seq, name, text in collect_sorted_rows(
        rows.unfold(events_df).select("seq", "column_name", "column_value")
    ):
        envelope = json.loads(payloads[seq], parse_float=Decimal, parse_int=Decimal)
        entries = [*envelope.get("identity", ()), *envelope.get("columns", ())]
        if isinstance(
            value := {entry["name"]: entry["value"] for entry in entries}[name], Decimal
        ):
            assert re.fullmatch(r"-?\d+(\.\d*[1-9])?", text) and Decimal(text) == value
            formatted_numbers.append(text)

    assert max(map(len, formatted_numbers)) > 1000


def test_21_million_character_change_keeps_partition_key_and_is_replicated(
    spark, tmp_path
):
    prefix, suffix = (
        make_change_payload("I", {"id": 1, "content": "@"}, table="files")
        .decode()
        .split("@")
    )
    payload = F.concat(
        F.lit(prefix), F.repeat(F.lit("x"), F.col("lsn").cast("int")), F.lit(suffix)
    ).cast("binary")
    events_df = Table(spark, f"{tmp_path}/events").replace(
        create_events_df(spark, (21_000_000, b""))
    )
    events_df = events_df.withColumn("payload", payload)
    replica = Replica(Table(spark, f"{tmp_path}/replica"))

    replica.apply(events_df)

    assert collect_sorted_rows(
        routing.with_routing(events_df).select("partition_key")
    ) == [("public.files:id=1",)]
    assert collect_sorted_rows(replica.read().select(F.length("row_text"))) == [
        (21_000_000 + len("content=|id=1"),)
    ]


def test_nested_values_are_preserved_and_not_parsed_as_numbers(spark):
    values = {
        "id": 1,
        "total": {"number_literal": "12"},
        "nested": {"value": "@"},
        "plain": "@",
    }
    events_df = create_events_df(
        spark, (1, make_change_payload("I", values).replace(b'"@"', b"1e5"))
    )

    column_values = dict(
        collect_sorted_rows(
            rows.unfold(events_df).select("column_name", "column_value")
        )
    )

    assert column_values == {
        "id": "1",
        "total": '{"number_literal":"12"}',
        "nested": '{"value":1e5}',
        "plain": "100000",
    }
    assert collect_sorted_rows(
        replicas.consolidated_orders(events_df).select("id", "total")
    ) == [(1, None)]
