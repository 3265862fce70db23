"""Test small CDC logs against hand-computed results. The malformed payloads are synthetic."""

import json

import pytest

from tests.support import (
    timestamp_at,
    make_change_payload,
    create_events_df,
    create_df,
    collect_sorted_rows,
)
from weirflow.plans.cdc import acks, envelopes, history


@pytest.fixture
def log(spark):
    """Row 1 is inserted, updated, deleted and reinserted, then its update is replayed. Row 2's key changes to 3."""
    partial_update = (20, make_change_payload("U", {"id": 1, "note": None}))
    return create_events_df(
        spark,
        (10, make_change_payload("I", {"id": 1, "note": "first", "size": 1})),
        partial_update,
        (30, make_change_payload("D", old={"id": 1})),
        (40, make_change_payload("I", {"id": 1, "note": "again"})),
        partial_update,
        (50, make_change_payload("I", {"id": 2, "size": 2})),
        (60, make_change_payload("U", {"id": 3}, {"id": 2})),
        (70, make_change_payload("U", {"id": 1, "size": 7})),
    )


def test_partial_updates_preserve_omitted_columns_until_delete_or_key_change(log):
    assert collect_sorted_rows(
        history.apply_partial_updates(log).select(
            "row_key", "column_name", "column_value", "set_lsn"
        )
    ) == [
        ("id=1", "id", "1", 70),
        ("id=1", "note", "again", 40),
        ("id=1", "size", "7", 70),
        ("id=3", "id", "3", 60),
    ]


def test_row_versions_continue_numbering_after_delete_and_record_end_reason(log):
    versions_df = history.build_row_versions(log).select(
        "row_key", "version_no", "valid_from_lsn", "valid_to_lsn", "ended_by"
    )

    assert collect_sorted_rows(versions_df) == [
        ("id=1", 1, 10, 20, "replaced"),
        ("id=1", 2, 20, 30, "deleted"),
        ("id=1", 3, 40, 70, "replaced"),
        ("id=1", 4, 70, None, None),
        ("id=2", 1, 50, 60, "moved"),
        ("id=3", 1, 60, None, None),
    ]


def test_change_sequence_requires_insert_update_and_delete_for_same_key(log):
    assert collect_sorted_rows(
        history.check_change_sequence(log).drop("slot", "table_name")
    ) == [
        ("id=1", 5, "insert", "update", True),
        ("id=2", 1, "insert", "insert", False),
        ("id=3", 1, "update", "update", False),
    ]


def test_acks_are_applied_once_by_id_and_in_order_by_lsn(spark):
    events_df = create_events_df(spark, (10, b""), (10, b""))
    ack_keys = [
        (2, None),
        (2, None),
        (9, None),
        (9, None),
        (None, 10),
        (None, 10),
        (None, 10),
        (None, 11),
    ]
    acks_df = create_df(
        spark,
        "publish_acks",
        [
            (ack_seq, "a", *ack_key, timestamp_at(-ack_seq))
            for ack_seq, ack_key in enumerate(ack_keys, 1)
        ],
    )

    by_id_df = acks.reconcile_by_id(events_df, acks_df).select(
        "ack_seq", "ack_status", "event_lsn"
    )
    by_lsn_df = acks.reconcile_by_lsn(events_df, acks_df).select(
        "ack_seq", "ack_status", "event_seq"
    )

    assert collect_sorted_rows(by_id_df) == [
        (1, "applied", 10),
        (2, "duplicate", 10),
        (3, "unknown", None),
        (4, "unknown", None),
    ]
    assert collect_sorted_rows(by_lsn_df) == [
        (5, "applied", 1),
        (6, "applied", 2),
        (7, "duplicate", None),
        (8, "unknown", None),
    ]


def test_inflight_interval_includes_arrival_and_excludes_ack_time(spark):
    arrivals = [(1, 0, 100), (2, 5, 1), (3, 6, 2), (4, 7, 50), (5, 86_400, 4)]
    schema = "slot string, seq bigint, arrival_ts timestamp, record_size bigint"
    records_df = create_df(
        spark,
        schema,
        [("a", seq, timestamp_at(second), size) for seq, second, size in arrivals],
    )
    ack_time_by_seq = {1: 5, 3: 8, 4: 7}
    acks_df = create_df(
        spark,
        "publish_acks",
        [
            (seq, "a", seq, None, timestamp_at(second))
            for seq, second in ack_time_by_seq.items()
        ],
    )

    peaks_df = acks.compute_inflight_peaks(records_df, acks_df).select(
        "arrival_date", "peak_messages", "peak_bytes"
    )

    assert collect_sorted_rows(peaks_df) == [
        (timestamp_at(0).date(), 2, 100),
        (timestamp_at(86_400).date(), 2, 5),
    ]


def test_envelope_validation_reports_each_violated_rule(spark):
    def make_envelope(action, **overrides):
        base_envelope = json.loads(
            make_change_payload(action, {"id": 1}, {"id": 1})
        ) | {"lsn": "0/1", "timestamp": "2024-01-01"}
        return 0, json.dumps(base_envelope | overrides).encode()

    payloads = [
        make_envelope("U"),
        make_envelope("D", columns=[], identity=None),
        make_envelope("T", table=7, pk=[]),
        (0, b"[1]"),
    ]

    violations_df = envelopes.find_violations(
        create_events_df(spark, *payloads)
    ).select("seq", "rule_name")

    assert collect_sorted_rows(violations_df) == [
        (2, "identity"),
        (3, "action"),
        (3, "pk"),
        (3, "table"),
        (4, "not_object"),
    ]
