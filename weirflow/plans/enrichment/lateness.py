"""Arrival delay metrics and late data handling for the fact, session and attribution streams."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.functions.times import MICROS_PER_SECOND, get_period_index, utc_date
from weirflow.operators.interval_join import interval_join, prune_redundant_rows
from weirflow.operators.lookup import broadcast_if_small, lookup
from weirflow.operators.quantiles import percentile_aggregates
from weirflow.operators.running import max_before, with_running_aggregates
from weirflow.plans.enrichment.joins import Timing, select_preferred_matches
from weirflow.workspace import materialize

STREAM_NAMES = ("fact", "session", "attribution")


def union_arrivals(
    facts: DataFrame,
    sessions: DataFrame,
    attributions: DataFrame,
    timing: Timing = Timing(),
) -> DataFrame:
    """Union the three streams, adding each stream's watermark delay and dropping rows with a null event time."""
    streams = [
        (facts, "event_id", "event_id", "event_ts", timing.fact_watermark),
        (sessions, "session_id", "user_id", "session_ts", timing.session_watermark),
        (
            attributions,
            "event_id",
            "event_id",
            "attribution_ts",
            timing.attribution_watermark,
        ),
    ]
    aligned = [
        df.select(
            F.lit(name).alias("stream_name"),
            F.col(id_col).alias("row_id"),
            F.col(join_key).alias("join_key"),
            F.col(time_col).alias("event_time"),
            "arrived_at",
            F.lit(delay * MICROS_PER_SECOND).alias("allowed_us"),
        )
        for name, (df, id_col, join_key, time_col, delay) in zip(STREAM_NAMES, streams)
    ]
    return reduce(DataFrame.unionByName, aligned).filter(
        F.col("event_time").isNotNull()
    )


def delay_quantiles(arrivals: DataFrame) -> DataFrame:
    """Compute delay percentiles and count rows over the watermark delay, per stream and day of ``union_arrivals``."""
    delays = arrivals.withColumn(
        "delay_us", F.unix_micros("arrived_at") - F.unix_micros("event_time")
    )
    return delays.groupBy(
        "stream_name", utc_date("arrived_at").alias("arrival_date")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("delay_us") > F.col("allowed_us")).alias("over_delay_count"),
        *percentile_aggregates("delay_us", "us"),
    )


def late_rows(arrivals: DataFrame, trigger_seconds: int = 5) -> DataFrame:
    """Return the ``union_arrivals`` rows whose event time is older than the watermark of their arrival trigger.

    A stream's watermark is its maximum event time in earlier triggers minus its delay. The global watermark
    is the minimum across streams, and is undefined until every stream has one.
    """
    with_trigger = arrivals.withColumn(
        "trigger", get_period_index("arrived_at", trigger_seconds)
    )
    candidate_watermark = F.unix_micros("event_time") - F.col("allowed_us")
    triggers = with_trigger.groupBy("trigger").agg(
        F.min(F.unix_micros("event_time")).alias("oldest_us"),
        *(
            F.max(F.when(F.col("stream_name") == name, candidate_watermark)).alias(name)
            for name in STREAM_NAMES
        ),
    )
    stream_watermarks = {
        f"{name}_offer": max_before(F.col(name)) for name in STREAM_NAMES
    }
    # Keep only triggers that contain late rows, which usually makes this side of the join small.
    watermarks = (
        with_running_aggregates(triggers, [], ["trigger"], stream_watermarks)
        .dropna(subset=list(stream_watermarks))
        .filter(F.col("oldest_us") < F.least(*stream_watermarks))
        .select(
            "trigger",
            F.timestamp_micros(F.least(*stream_watermarks)).alias("watermark_ts"),
        )
    )
    late_arrivals = lookup(with_trigger, watermarks, ["trigger"]).filter(
        F.col("event_time") < F.col("watermark_ts")
    )
    trigger_start = F.timestamp_seconds(F.col("trigger") * trigger_seconds).alias(
        "trigger_start"
    )
    return late_arrivals.select(
        "stream_name",
        "row_id",
        "join_key",
        "event_time",
        "arrived_at",
        trigger_start,
        "watermark_ts",
    )


def reprocess_late_events(
    facts: DataFrame,
    sessions: DataFrame,
    attributions: DataFrame,
    timing: Timing = Timing(),
) -> DataFrame:
    """Recompute ``select_preferred_matches`` for events that may be incorrect or missing due to late data.

    An event is affected if a late fact or attribution has its ID, or if a late session matches one of its
    facts. Only the facts and attributions of affected events are rejoined.
    """
    late_arrivals = materialize(
        late_rows(union_arrivals(facts, sessions, attributions, timing)), "late-rows"
    )
    is_session = F.col("stream_name") == "session"
    late_sessions = late_arrivals.filter(is_session).select(
        F.col("join_key").alias("user_id"), F.col("event_time").alias("session_ts")
    )
    late_session_matches = interval_join(
        facts,
        prune_redundant_rows(late_sessions, timing.sessions, []),
        timing.sessions,
        "inner",
    )
    late_event_ids = late_arrivals.filter(~is_session).select(
        F.col("join_key").alias("event_id")
    )
    affected_ids = broadcast_if_small(
        materialize(
            late_event_ids.union(late_session_matches.select("event_id")).distinct(),
            "affected",
        )
    )
    affected_facts, affected_attributions = (
        df.join(affected_ids, "event_id", "left_semi") for df in (facts, attributions)
    )
    return select_preferred_matches(
        affected_facts, sessions, affected_attributions, timing
    )
