"""Streaming enrichment jobs.

The fact, session and attribution streams are joined using watermark-bounded state. Dimension tables are
reloaded for every micro-batch, so they stay out of the state and a new snapshot takes effect immediately.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirflow.operators.dedup import latest_by_key
from weirflow.operators.lookup import fits_broadcast
from weirflow.operators.merge import KeyedTable
from weirflow.plans.enrichment import joins
from weirflow.plans.enrichment.joins import Timing
from weirflow.plans.enrichment.open_window import OpenWindow, union_streams
from weirflow.plans.health.monitor import HealthLogger
from weirflow.sources.micro_batches import BatchId, append_batch
from weirflow.sources.tables import Table
from weirflow.streaming.runner import RunReport, StreamOptions, await_query
from weirflow.streaming.sinks import start_foreach_batch_sink
from weirflow.streaming.state import BatchStateStore

APPEND_COLUMNS = [
    *joins.FACT_COLUMNS,
    "session_id",
    "campaign_id",
    "customer_segment",
    "product_category",
    "processed_at",
]


def enriched_events(table: Table) -> KeyedTable:
    """Return the upsert target. It also stores the fact's ``arrived_at`` to preserve match priority across merges."""
    return KeyedTable(table, ["event_id"], joins.MATCH_PRIORITY_COLUMNS)


def with_watermark(
    stream: DataFrame, time_column: str, delay_seconds: int
) -> DataFrame:
    """Apply a watermark, dropping rows with a null event time as they could never match or be evicted from state."""
    return stream.filter(F.col(time_column).isNotNull()).withWatermark(
        time_column, f"{delay_seconds} seconds"
    )


@dataclass(frozen=True)
class Dimensions:
    """The tables that hold the current customer and product snapshots."""

    customers: Table
    products: Table

    @contextmanager
    def added_to(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the micro-batch joined to the current dimension snapshots. Write it inside the ``with`` block."""
        snapshots = (self.customers.read(), self.products.read())
        if not all(map(fits_broadcast, snapshots)):
            # Persist so that sampling for hot keys in the lookups does not recompute the upstream joins.
            batch_df.persist()
        try:
            yield joins.with_dimensions(batch_df, *snapshots)
        finally:
            batch_df.unpersist()


def start_dimension_append(
    stream: DataFrame,
    dimensions: Dimensions,
    columns: Sequence[str],
    target: Table,
    name: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Join each micro-batch to the current dimension snapshots and append ``columns`` to ``target``."""

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with dimensions.added_to(batch_df) as enriched:
            append_batch(target, enriched.select(*columns), batch_id)

    return start_foreach_batch_sink(stream, process_batch, name, options)


@dataclass(frozen=True)
class EnrichmentJob:
    """Joins the fact, session and attribution streams and adds the customer and product dimensions.

    The slowest of the three streams sets the watermark. ``clock`` sets a fixed ``processed_at`` timestamp.
    """

    facts: Table
    sessions: Table
    attributions: Table
    dimensions: Dimensions
    options: StreamOptions
    timing: Timing = Timing()
    clock: datetime | None = None

    def start_upsert(
        self, target: Table, name: str = "enrich_upsert"
    ) -> StreamingQuery:
        """Upsert one row per ``event_id`` into the ``enriched_events`` table at ``target``.

        The row that ranks highest by ``joins.MATCH_PRIORITY_COLUMNS`` is kept. A fact is merged as soon as it
        arrives, and again whenever a better match is found.
        """
        tables = (self.facts, self.sessions, self.attributions)
        stream = union_streams(
            *(table.stream(self.options.max_batch_bytes) for table in tables)
        )
        state = BatchStateStore(
            f"{self.options.checkpoint}/{name}_window",
            stream.schema.toNullable().toDDL(),
        )
        window = OpenWindow(state, self.timing)
        events_table = enriched_events(target)

        def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            best_matches = latest_by_key(
                window.advance(batch_df, batch_id.number),
                events_table.keys,
                events_table.order_by,
            )
            with self.dimensions.added_to(
                joins.with_processed_at(best_matches, self.clock)
            ) as enriched:
                events_table.merge(
                    enriched.select(*joins.ENRICHED_COLUMNS, "arrived_at")
                )

        return start_foreach_batch_sink(stream, upsert_batch, name, self.options)

    def start_append(
        self, target: Table, name: str = "enrich_append"
    ) -> StreamingQuery:
        """Append one row per fact, matching session and matching attribution to ``target``.

        A fact without a session or attribution is emitted once the watermark rules out a future match.
        """
        return start_dimension_append(
            self._matches(), self.dimensions, APPEND_COLUMNS, target, name, self.options
        )

    def run_append(self, target: Table, name: str = "enrich_append") -> RunReport:
        """Run ``start_append`` to completion while logging query health and alerts."""
        with HealthLogger(target.spark, name):
            return await_query(self.start_append(target, name))

    def _matches(self) -> DataFrame:
        max_batch_bytes = self.options.max_batch_bytes
        timing = self.timing
        facts = self.facts.stream(max_batch_bytes).select(*joins.FACT_COLUMNS)
        matches = joins.join_all_matches(
            with_watermark(facts, "event_ts", timing.fact_watermark),
            with_watermark(
                self.sessions.stream(max_batch_bytes),
                "session_ts",
                timing.session_watermark,
            ),
            with_watermark(
                self.attributions.stream(max_batch_bytes),
                "attribution_ts",
                timing.attribution_watermark,
            ),
            timing,
        )
        return joins.with_processed_at(matches, self.clock)


def build_session_stream(
    facts: DataFrame, sessions: DataFrame, timing: Timing = Timing()
) -> DataFrame:
    """Join facts to their sessions with bounded state. Rows behind the watermark may be dropped."""
    return joins.join_sessions(
        with_watermark(
            facts.select("event_id", "event_ts", "user_id"),
            "event_ts",
            timing.fact_watermark,
        ),
        with_watermark(sessions, "session_ts", timing.session_watermark),
        timing,
    )


def build_unattributed_stream(
    facts: DataFrame, attributions: DataFrame, timing: Timing = Timing()
) -> DataFrame:
    """Return facts with no campaign attribution, emitting each once the watermark passes its join window."""
    joined = joins.join_attributions(
        with_watermark(
            facts.select("event_id", "event_ts", "user_id"),
            "event_ts",
            timing.fact_watermark,
        ),
        with_watermark(attributions, "attribution_ts", timing.attribution_watermark),
        timing,
    )
    return joined.filter(F.col("attribution_ts").isNull()).drop(
        *joins.ATTRIBUTION_COLUMNS
    )
