"""Streaming jobs that track the ack frontier and change volume of each replication slot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirflow.functions.numbers import floor_divide
from weirflow.functions.times import utc_date
from weirflow.operators.dedup import latest_by_key
from weirflow.operators.lookup import broadcast_if_small, lookup
from weirflow.operators.merge import KeyedTable
from weirflow.plans.cdc import acks, envelopes, frames
from weirflow.sources.micro_batches import (
    CHECKPOINT,
    MICRO_BATCH,
    BatchId,
    append_batch,
    read_batch,
)
from weirflow.sources.tables import Table
from weirflow.streaming.order import validate_order
from weirflow.streaming.runner import StreamOptions
from weirflow.streaming.sinks import start_aggregate_sink, start_foreach_batch_sink
from weirflow.workspace import materialize

_FRONTIER_SCHEMA = "slot string, event_count bigint, frontier_lsn bigint, pending_count bigint, first_unacked_seq bigint"
_VOLUME_SCHEMA = (
    "slot string, table_name string, arrival_date date, insert_count bigint, update_count bigint, "
    "delete_count bigint, payload_bytes bigint"
)
_RANGE_SCHEMA = (
    "slot string, seq_range bigint, updated_in bigint, events bigint, last_seq bigint, "
    "first_unacked_seq bigint, released struct<seq bigint, lsn bigint, events bigint, is_acked boolean>, "
    "runs array<struct<seq bigint, lsn bigint, events bigint, is_acked boolean>>"
)
_RANGE_KEY = ["slot", "seq_range"]


def start_frontier_tracker(
    event_stream: DataFrame,
    ack_stream: DataFrame,
    target: Table,
    options: StreamOptions,
    name: str = "ack_frontier",
    seqs_per_range: int = 16_384,
    compact_every: int = 64,
) -> StreamingQuery:
    """Append every slot's ack frontier to ``target`` after each micro-batch. Frontiers never decrease.

    The job fails if an event arrives in a later micro-batch than a higher ``seq`` from the same slot. Acks may
    arrive at any time, even before their event. The state has one row per slot and ``seq`` range, and the range
    size is fixed for the life of the checkpoint. Each micro-batch writes only the ranges it affects. Within a
    range, consecutive acknowledged events are collapsed into one entry. Ranges behind the frontier are summarized
    by two values in ``target`` and evicted from the state at the next compaction.
    """
    state = Table(target.spark, f"{options.checkpoint}/{name}_pending").with_schema(
        _RANGE_SCHEMA
    )
    ranges = KeyedTable(state, _RANGE_KEY)
    history = target.with_schema(
        f"{_FRONTIER_SCHEMA}, last_seq bigint, first_open_range bigint, closed_events bigint"
    )

    def process_batch(entries: DataFrame, batch_id: BatchId) -> None:
        previous_frontiers = read_batch(history, batch_id.previous)
        validate_order(entries.filter("events > 0"), previous_frontiers, "slot", "seq")
        range_keys = materialize(entries.select(*_RANGE_KEY).distinct(), "ranges")
        affected_ranges = ranges.read().join(
            broadcast_if_small(range_keys), _RANGE_KEY, "left_semi"
        )
        # Skip ranges written by an earlier attempt so that a retried micro-batch does not double-count events.
        is_applied = F.col("updated_in") == batch_id.number
        new_entries = entries.join(
            affected_ranges.filter(is_applied), _RANGE_KEY, "left_anti"
        )
        all_entries = new_entries.unionByName(
            affected_ranges.filter(~is_applied).select(*_RANGE_KEY, F.inline("runs"))
        )
        ranges.merge(
            _aggregate_ranges(all_entries)
            .withColumn("updated_in", F.lit(batch_id.number))
            .to(state.schema)
        )
        append_batch(
            target,
            _compute_frontiers(
                _filter_open_ranges(ranges.read(), previous_frontiers),
                previous_frontiers,
            ),
            batch_id,
        )
        if (batch_id.number + 1) % compact_every == 0:
            ranges.compact(keep=lambda df: _filter_open_ranges(df, previous_frontiers))

    entry_stream = acks.union_events_and_acks(event_stream, ack_stream).withColumn(
        "seq_range", floor_divide(F.col("seq"), seqs_per_range)
    )
    return start_foreach_batch_sink(entry_stream, process_batch, name, options)


def _filter_open_ranges(ranges: DataFrame, frontiers: DataFrame) -> DataFrame:
    joined = lookup(ranges, frontiers.select("slot", "first_open_range"), ["slot"])
    return joined.filter(
        "first_open_range IS NULL OR seq_range >= first_open_range"
    ).drop("first_open_range")


def _aggregate_ranges(entries: DataFrame) -> DataFrame:
    """Return one row per range with its ``runs``, dropping acks whose event can no longer arrive."""
    is_event = F.col("events") > 0
    is_acked = F.col("is_acked")
    seq = F.col("seq")
    entries_by_seq = entries.groupBy(*_RANGE_KEY, "seq").agg(
        *(F.max(name).alias(name) for name in ("lsn", "events", "is_acked"))
    )
    lookahead_window = (
        Window.partitionBy(*_RANGE_KEY)
        .orderBy(seq.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lookahead_exprs = {
        "next_gap": F.min(F.when(~is_acked, seq)),
        "next_event": F.min(F.when(is_event, seq)),
    }
    entry = F.struct("seq", "lsn", "events", "is_acked")
    first_run = F.min(F.when(is_event, entry))
    return (
        entries_by_seq.withColumns(
            {
                name: expr.over(lookahead_window)
                for name, expr in lookahead_exprs.items()
            }
        )
        .filter(is_event | F.col("next_event").isNull())
        .groupBy(
            *_RANGE_KEY,
            "is_acked",
            F.when(is_event & is_acked, F.col("next_gap")).otherwise(seq),
        )
        .agg(
            F.max(seq).alias("seq"),
            F.max("lsn").alias("lsn"),
            F.sum("events").alias("events"),
        )
        .groupBy(*_RANGE_KEY)
        .agg(
            F.sum("events").alias("events"),
            F.max(F.when(is_event, seq)).alias("last_seq"),
            F.min(F.when(~is_acked, seq)).alias("first_unacked_seq"),
            F.when(first_run["is_acked"], first_run).alias("released"),
            F.collect_list(entry).alias("runs"),
        )
    )


def _compute_frontiers(
    open_ranges: DataFrame, previous_frontiers: DataFrame
) -> DataFrame:
    """Compute each slot's frontier from its closed ranges and the acked runs before its first unacked event."""
    ranges = open_ranges.filter("events > 0")
    first_unacked_seq = F.col("gap")
    events = F.col("events")
    first_open_range = F.coalesce(
        F.min_by("seq_range", "first_unacked_seq"), F.max("seq_range")
    )
    gaps = ranges.groupBy("slot").agg(
        F.min("first_unacked_seq").alias("gap"), first_open_range.alias("first_open")
    )
    released_run = F.when(
        first_unacked_seq.isNull() | (F.col("released.seq") < first_unacked_seq),
        F.col("released"),
    )
    slot_totals = (
        lookup(ranges, materialize(gaps, "gaps"), ["slot"])
        .groupBy("slot", "gap", "first_open")
        .agg(
            F.sum(events).alias("events"),
            F.sum(released_run["events"]).alias("released_events"),
            F.max(released_run["lsn"]).alias("released_lsn"),
            F.sum(F.when(F.col("seq_range") < F.col("first_open"), events)).alias(
                "closing_events"
            ),
            F.max("last_seq").alias("last_seq"),
        )
    )
    closed_events = F.zeroifnull("closed_events")
    return slot_totals.join(
        previous_frontiers.select("slot", "frontier_lsn", "closed_events"),
        "slot",
        "left",
    ).select(
        "slot",
        (closed_events + events).alias("event_count"),
        F.greatest("released_lsn", "frontier_lsn", F.lit(0)).alias("frontier_lsn"),
        (events - F.zeroifnull("released_events")).alias("pending_count"),
        first_unacked_seq.alias("first_unacked_seq"),
        "last_seq",
        F.col("first_open").alias("first_open_range"),
        (closed_events + F.zeroifnull("closing_events")).alias("closed_events"),
    )


def read_current_frontiers(target: Table) -> DataFrame:
    """Return the latest row for each slot from the table written by ``start_frontier_tracker``."""
    history = target.with_schema(
        f"{_FRONTIER_SCHEMA}, {CHECKPOINT} bigint, {MICRO_BATCH} bigint"
    ).read_or_empty()
    return latest_by_key(history, ["slot"], [CHECKPOINT, MICRO_BATCH]).drop(
        CHECKPOINT, MICRO_BATCH
    )


def change_volume(events: DataFrame) -> DataFrame:
    """Count changes by kind and sum payload bytes per slot, source table and day. Late data is never dropped."""
    kinds = envelopes.CHANGE_KINDS.values()
    counts = [
        F.count_if(F.col("change_kind") == kind).alias(f"{kind}_count")
        for kind in kinds
    ]
    daily_groups = envelopes.extract_changes(events).groupBy(
        "slot", "table_name", utc_date("arrival_ts").alias("arrival_date")
    )
    return daily_groups.agg(
        *counts, F.sum(frames.payload_bytes()).alias("payload_bytes")
    )


def volume_table(table: Table) -> KeyedTable:
    """Return the keyed table that stores ``change_volume`` results, partitioned by arrival date."""
    keys = ["slot", "table_name", "arrival_date"]
    return KeyedTable(
        table.with_schema(_VOLUME_SCHEMA), keys, partition_by="arrival_date"
    )


def start_volume_tracker(
    event_stream: DataFrame,
    target: Table,
    options: StreamOptions,
    name: str = "change_volume",
) -> StreamingQuery:
    """Start a streaming query that keeps the ``volume_table`` at ``target`` up to date."""
    return start_aggregate_sink(
        change_volume(event_stream), volume_table(target), name, options
    )
