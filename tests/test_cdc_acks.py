"""Tests for the ack frontier with out-of-order, duplicate, early or missing acks, and for the slot trackers."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    StreamingSource,
    timestamp_at,
    make_change_payload,
    make_data_frame,
    create_events_df,
    create_df,
    collect_sorted_rows,
)
from weirflow.operators.merge import KeyedTable
from weirflow.plans.cdc import acks, frames, trackers
from weirflow.sources.tables import Table
from weirflow.streaming.runner import await_query


def create_acks_df(spark, *seqs):
    return create_df(
        spark,
        "publish_acks",
        [
            (ack_seq, "a", seq, None, timestamp_at(ack_seq))
            for ack_seq, seq in enumerate(seqs, 1)
        ],
    )


def collect_frontier_advances(spark, lsns, acked):
    history_df = acks.frontier_history(
        create_events_df(spark, *((lsn, b"") for lsn in lsns)),
        create_acks_df(spark, *acked),
    )
    return collect_sorted_rows(
        history_df.select("ack_seq", "previous_lsn", "frontier_lsn")
    )


def test_events_with_same_lsn_are_acked_individually(spark):
    assert collect_frontier_advances(
        spark, [100, 100, 200, 150], acked=[2, 1, 1, 99, 4, 3]
    ) == [(2, 0, 100), (6, 100, 200)]


def test_reverse_order_acks_advance_frontier_only_on_last_ack(spark):
    count = 10_000
    assert collect_frontier_advances(
        spark, range(1, count + 1), acked=range(count, 0, -1)
    ) == [(count, 0, count)]


def test_acked_events_after_a_gap_remain_pending(spark):
    frontiers_df = acks.frontiers(
        create_events_df(spark, (100, b""), (200, b""), (300, b"")),
        create_acks_df(spark, 3, 1),
    )

    assert collect_sorted_rows(frontiers_df) == [("a", 3, 100, 2, 2)]


def test_tracker_matches_full_recompute_after_each_restart_and_compacts_acked_events(
    spark, tmp_path, once
):
    rng = random.Random(3)
    events = [
        (rng.choice("aab") if seq else "idle", seq, seq * 10 - rng.randrange(30))
        for seq in range(30)
    ]
    ack_rows = [(slot, seq) for slot, seq, _ in events if seq != 15] + [
        ("a", -1),
        ("no events", 1),
    ]
    ack_rows.sort(key=lambda ack: ack[1] + rng.randrange(-12, 12))
    event_source = StreamingSource(
        spark, tmp_path / "events", "slot string, seq bigint, lsn bigint"
    )
    ack_source = StreamingSource(spark, tmp_path / "acks", "slot string, seq bigint")
    target = Table(spark, f"{tmp_path}/frontiers")

    def compute_expected_frontiers(known_events, known_acks):
        for slot in sorted({event[0] for event in known_events}):
            slot_events = [event for event in known_events if event[0] == slot]
            gap_index = next(
                (
                    index
                    for index, event in enumerate(slot_events)
                    if event[:2] not in known_acks
                ),
                len(slot_events),
            )
            frontier = max([0, *(lsn for _, _, lsn in slot_events[:gap_index])])
            yield slot, len(slot_events), frontier, len(slot_events) - gap_index, (
                slot_events[gap_index][1] if gap_index < len(slot_events) else None
            )

    for end in (11, 22, 33):
        event_source.add(*events[end - 11 : end])
        ack_source.add(*ack_rows[end - 11 : end])
        await_query(
            trackers.start_frontier_tracker(
                event_source.table.stream(), ack_source.table.stream(), target, once
            )
        )
        expected = list(compute_expected_frontiers(events[:end], ack_rows[:end]))
        assert collect_sorted_rows(trackers.read_current_frontiers(target)) == expected

    state_table = KeyedTable(
        Table(spark, f"{once.checkpoint}/ack_frontier_pending"), ["slot", "seq_range"]
    )
    stored_runs_df = state_table.read().select(F.inline("runs")).filter("events > 0")
    acked_prefix_run_count, pending_run_count = (
        len(expected),
        2,
    )  # One run per slot, plus the gap and the run after it
    assert stored_runs_df.count() == acked_prefix_run_count + pending_run_count


def test_tracker_writes_only_affected_ranges_tolerates_replay_and_rejects_out_of_order_events(
    spark, tmp_path, once, monkeypatch
):
    event_source = StreamingSource(
        spark, tmp_path / "events", "slot string, seq bigint, lsn bigint"
    )
    ack_source = StreamingSource(spark, tmp_path / "acks", "slot string, seq bigint")
    target = Table(spark, f"{tmp_path}/frontiers")

    def run_tracker():
        streams = event_source.table.stream(), ack_source.table.stream()
        await_query(
            trackers.start_frontier_tracker(
                *streams, target, once, "t", seqs_per_range=10, compact_every=3
            )
        )

    event_source.add(*(("a", seq, seq) for seq in range(35)))
    ack_source.add(*(("a", seq) for seq in range(23) if seq != 4))
    run_tracker()
    event_source.add(("a", 35, 35), ("a", 36, 36))
    ack_source.add(("a", 4), ("a", 35), ("a", 36))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(trackers, "append_batch")
        run_tracker()
    run_tracker()

    assert collect_sorted_rows(trackers.read_current_frontiers(target)) == [
        ("a", 37, 22, 14, 23)
    ]
    written_df = spark.read.parquet(f"{once.checkpoint}/t_pending/_incoming/*/*")
    assert collect_sorted_rows(written_df.select("seq_range")) == [(0,), (3,)]
    ack_source.add(("a", 23), ("a", 4))
    run_tracker()
    assert collect_sorted_rows(trackers.read_current_frontiers(target)) == [
        ("a", 37, 23, 13, 24)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{once.checkpoint}/t_pending").select("seq_range")
    ) == [(2,), (3,)]
    event_source.add(("a", 30, 30))
    with pytest.raises(StreamingQueryException, match="has seq 30 after 36"):
        run_tracker()


def test_change_volume_accumulates_across_restarts(spark, tmp_path, once):
    source = StreamingSource(spark, tmp_path / "in", "replication_frames")
    target = Table(spark, f"{tmp_path}/volume")
    payload = make_change_payload("I", {"id": 1})

    for seq, offset_seconds in enumerate((86_400, 0, 86_401)):
        source.add(
            (seq, "a", timestamp_at(offset_seconds), make_data_frame(seq, payload))
        )
        await_query(
            trackers.start_volume_tracker(
                frames.events(source.table.stream()), target, once
            )
        )

    daily_volume_df = (
        trackers.volume_table(target)
        .read()
        .select("arrival_date", "insert_count", "payload_bytes")
    )
    assert collect_sorted_rows(daily_volume_df) == [
        (timestamp_at(0).date(), 1, len(payload)),
        (timestamp_at(86_400).date(), 2, 2 * len(payload)),
    ]
