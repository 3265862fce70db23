"""CDC forwarding job: decode, assign partition keys, batch, send with retries, store dead letters, then acknowledge."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirflow.functions.log_positions import read_lsn
from weirflow.operators.lookup import lookup
from weirflow.operators.packing import BatchLimits
from weirflow.operators.running import (
    running_count,
    running_max,
    with_running_aggregates,
)
from weirflow.plans.cdc import delivery, envelopes, frames
from weirflow.plans.cdc.publisher import NEVER_SENT, Sink, publish
from weirflow.plans.cdc.retries import RetryPolicy
from weirflow.plans.cdc.routing import MAX_INFLIGHT_BYTES, KeyPolicy
from weirflow.session import run_concurrently
from weirflow.sources.micro_batches import BatchId, append_batch, read_batch
from weirflow.sources.tables import Table
from weirflow.streaming.order import validate_order
from weirflow.streaming.runner import StreamOptions
from weirflow.streaming.sinks import start_foreach_batch_sink

logger = logging.getLogger(__name__)

_LEDGER_SCHEMA = (
    "slot string, seq bigint, lsn bigint, ack_id bigint, partition_key string, record_size bigint, tries int, "
    "outcome string, drop_reason string, frontier_lsn bigint"
)
_FRONTIER_SCHEMA = (
    "slot string, last_ack_id bigint, confirmed_lsn bigint, last_seq bigint"
)


@dataclass(frozen=True)
class Forwarder:
    """Forward a stream of frames to ``sink`` and track delivery state in tables under ``namespace``.

    Each micro-batch adds a partition to these tables:

    * ``malformed``: frames that could not be decoded;
    * ``attempts``: the sink's response to every publish attempt;
    * ``dead_letters``: dropped records, with their payloads;
    * ``ledger``: every event with its ack ID and outcome;
    * ``frontiers``: the LSN that each slot can safely confirm to its database.

    Frontiers are written last, so they only advance past events that were delivered or dead-lettered.
    Starting from a new checkpoint resets event numbering and preserves all data written by earlier runs.

    Attributes:
        tables: Optional allowlist of source tables (``schema.table``) to forward.
        slots: Optional table whose ``confirmed_flush_lsn`` sets each slot's start position and minimum frontier.
        max_inflight_bytes: Larger records are never sent and are dead-lettered with the reason ``over_budget``.
    """

    spark: SparkSession
    sink: Sink
    namespace: str
    keys: KeyPolicy = KeyPolicy()
    limits: BatchLimits = BatchLimits()
    retry: RetryPolicy = RetryPolicy()
    tables: Sequence[str] | None = None
    slots: Table | None = None
    max_inflight_bytes: int = MAX_INFLIGHT_BYTES

    def __post_init__(self) -> None:
        if self.max_inflight_bytes < 1:
            raise ValueError("max_inflight_bytes must be positive.")

    @property
    def ledger(self) -> Table:
        """The ledger table, with one row per forwarded event."""
        return self.table("ledger").with_schema(_LEDGER_SCHEMA)

    @property
    def frontiers(self) -> Table:
        """The frontiers table, with one row per slot and micro-batch."""
        return self.table("frontiers").with_schema(_FRONTIER_SCHEMA)

    def start(
        self, frame_stream: DataFrame, options: StreamOptions, name: str = "cdc_forward"
    ) -> StreamingQuery:
        """Start the streaming query. It fails if an event arrives after a higher ``seq`` was confirmed for its slot.

        Extra columns in ``frame_stream`` are passed through to the sink with each record.
        """
        return start_foreach_batch_sink(frame_stream, self._forward, name, options)

    def table(self, name: str) -> Table:
        """Return the named table in the job's namespace."""
        return Table.within(self.spark, self.namespace, name)

    def _forward(self, batch_df: DataFrame, batch: BatchId) -> None:
        events, previous = frames.events(batch_df), read_batch(
            self.frontiers, batch.previous
        )
        validate_order(events, previous, "slot", "seq")
        if self.slots is not None:
            events = frames.filter_from_resume_position(events, self.slots.read())
            previous = (
                previous
                if batch.number
                else previous.unionByName(_get_start_positions(self.slots.read()), True)
            )
        filtered = envelopes.filter_by_tables(events, self.tables)
        attempts = publish(
            filtered,
            self.sink,
            self.keys,
            self.limits,
            self.retry,
            batch,
            self.max_inflight_bytes,
        )
        outcomes = delivery.final_attempts(
            append_batch(self.table("attempts"), attempts, batch), self.retry
        )
        drop_reason = F.when(
            F.col("final_attempt") == NEVER_SENT, "over_budget"
        ).otherwise(F.col("drop_reason"))
        outcomes = outcomes.withColumn("drop_reason", drop_reason)
        dead_letters = outcomes.filter(F.col("outcome") == "dropped").select(
            *delivery.DEAD_LETTER_COLUMNS
        )
        *_, entries = run_concurrently(
            batch_df.sparkSession,
            [
                lambda: self._set_aside(
                    "malformed", frames.find_malformed(batch_df), "error_reason", batch
                ),
                lambda: self._set_aside(
                    "dead_letters", dead_letters, "drop_reason", batch
                ),
                lambda: _build_ledger_entries(outcomes, previous),
            ],
        )
        self._acknowledge(append_batch(self.ledger, entries, batch), previous, batch)

    def _set_aside(
        self, table_name: str, records: DataFrame, reason_col: str, batch: BatchId
    ) -> None:
        counts = (
            append_batch(self.table(table_name), records, batch)
            .groupBy(reason_col)
            .count()
            .collect()
        )
        if counts:
            logger.warning(
                "Micro-batch %d added to %s: %s", batch.number, table_name, dict(counts)
            )

    def _acknowledge(
        self, entries: DataFrame, previous: DataFrame, batch: BatchId
    ) -> None:
        if lsn_regression_count := entries.filter(
            F.col("lsn") < F.col("frontier_lsn")
        ).count():
            message = (
                "Micro-batch %d has %d events below their slot's highest log position."
            )
            logger.warning(message, batch.number, lsn_regression_count)
        by_slot = previous.union(
            entries.select("slot", "ack_id", "frontier_lsn", "seq")
        ).groupBy("slot")
        append_batch(
            self.frontiers,
            by_slot.agg(*(F.max(name).alias(name) for name in previous.columns[1:])),
            batch,
        )


def _get_start_positions(slots: DataFrame) -> DataFrame:
    return slots.select(
        "slot", read_lsn(F.col("confirmed_flush_lsn")).alias("confirmed_lsn")
    ).dropna()


def _build_ledger_entries(outcomes: DataFrame, previous: DataFrame) -> DataFrame:
    """Build a micro-batch's ledger entries, continuing each slot's ack IDs and LSN from the ``previous`` frontiers."""
    detail_cols = [
        "partition_key",
        "record_size",
        F.col("final_attempt").alias("tries"),
        "outcome",
        "drop_reason",
    ]
    entries = outcomes.select(*frames.EVENT_KEY, "lsn", *detail_cols)
    numbered = with_running_aggregates(
        entries,
        ["slot"],
        ["seq"],
        {"number": running_count(), "top": running_max(F.col("lsn"))},
    )
    return lookup(numbered, previous, ["slot"]).select(
        *entries.columns[:3],
        (F.zeroifnull("last_ack_id") + F.col("number")).alias("ack_id"),
        *entries.columns[3:],
        F.greatest("top", F.zeroifnull("confirmed_lsn")).alias("frontier_lsn"),
    )
