"""Stateful matching of streaming facts to their best session and attribution, without join fan-out.

A stream-stream join emits every matching pair, so its output grows quadratically for hot users. Instead, this module
keeps rows that can still match in state between micro-batches and selects the best matches using running maxima.
Watermarks follow Spark semantics: each stream's maximum event time minus its delay, taking the minimum across streams.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from weirflow.functions.times import MICROS_PER_SECOND
from weirflow.plans.enrichment import joins
from weirflow.plans.enrichment.joins import Timing
from weirflow.streaming.state import BatchStateStore
from weirflow.workspace import materialize

logger = logging.getLogger(__name__)

_FACT = "fact"
_SESSION = "session"
_ATTRIBUTION = "attribution"
_MIN_TIMESTAMP_US = -(1 << 62)


def union_streams(
    facts: DataFrame, sessions: DataFrame, attributions: DataFrame
) -> DataFrame:
    """Union the three streams, tagging each row's source in ``kind`` and dropping rows with a null event time."""
    streams = {
        _FACT: (facts.select(*joins.FACT_COLUMNS, "arrived_at"), "event_ts"),
        _SESSION: (sessions.select("user_id", *joins.SESSION_COLUMNS), "session_ts"),
        _ATTRIBUTION: (
            attributions.select("event_id", *joins.ATTRIBUTION_COLUMNS),
            "attribution_ts",
        ),
    }
    tagged_streams = (
        df.withColumns(
            {
                "kind": F.lit(kind),
                "time_us": F.unix_micros(time_col),
                "is_news": F.lit(True),
            }
        )
        for kind, (df, time_col) in streams.items()
    )
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_streams,
    )
    return unioned.filter(F.col("time_us").isNotNull())


@dataclass(frozen=True)
class OpenWindow:
    """Join state: the ``union_streams`` rows not yet evicted by the watermark, with each fact's current best matches."""

    state: BatchStateStore
    timing: Timing

    def advance(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Process a micro-batch and return the facts that are new or have a better match."""
        previous_state = self.state.before(batch_df.sparkSession, batch_id)
        watermark = self._watermark(previous_state)
        is_on_time = F.col("time_us") > watermark
        observation = Observation()
        on_time_rows = batch_df.observe(
            observation, F.count_if(~is_on_time).alias("late")
        ).filter(is_on_time)
        retained_state = previous_state.filter(
            self._needed_until() >= watermark
        ).withColumn("is_news", F.lit(False))
        window_rows = materialize(on_time_rows.unionByName(retained_state), "window")
        non_fact_rows = window_rows.filter(F.col("kind") != _FACT)
        updated_state = self.state.save(
            self._matched_facts(window_rows).unionByName(non_fact_rows), batch_id
        )
        if late_count := observation.get["late"]:
            logger.warning(
                "Dropped %d late rows in micro-batch %d.", late_count, batch_id
            )
        return updated_state.filter(
            (F.col("kind") == _FACT) & F.col("is_news") & F.col("event_id").isNotNull()
        )

    def _watermark(self, state_df: DataFrame) -> int:
        """Derive the global watermark from state. This is safe because a stream's latest row is never evicted."""
        timing = self.timing
        delays = {_FACT: timing.fact_watermark, _SESSION: timing.session_watermark}
        delays[_ATTRIBUTION] = timing.attribution_watermark
        max_event_times = dict(state_df.groupBy("kind").max("time_us").collect())
        return min(
            max_event_times.get(kind, _MIN_TIMESTAMP_US) - delay * MICROS_PER_SECOND
            for kind, delay in delays.items()
        )

    def _needed_until(self) -> Column:
        """Return each row's state expiry time, in microseconds.

        Facts are retained while a match can still arrive, and other rows as long as any fact they can match.
        """
        fact_ttl_seconds = max(self.timing.session_bound, self.timing.attribution_bound)
        ttl_seconds = F.when(
            F.col("kind") == _SESSION, fact_ttl_seconds + self.timing.session_bound
        ).otherwise(fact_ttl_seconds)
        return F.col("time_us") + ttl_seconds.cast("bigint") * MICROS_PER_SECOND

    def _matched_facts(self, df: DataFrame) -> DataFrame:
        facts, sessions, attributions = (
            df.filter(F.col("kind") == kind) for kind in (_FACT, _SESSION, _ATTRIBUTION)
        )
        match_columns = [*joins.SESSION_COLUMNS, *joins.ATTRIBUTION_COLUMNS]
        facts_to_match = facts.withColumn(
            "_best_before", F.struct(*match_columns)
        ).drop(*match_columns)
        matched = joins.with_best_matches(
            facts_to_match, sessions, attributions, self.timing
        )
        is_new_or_updated = F.col("is_news") | (
            F.struct(*match_columns) != F.col("_best_before")
        )
        return matched.withColumn("is_news", is_new_or_updated).drop("_best_before")
