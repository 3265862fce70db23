"""Reports on the enrichment joins. Matches are counted without materializing pairs, avoiding join fan-out."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.functions.times import utc_date
from weirflow.operators.interval_join import (
    Interval,
    count_matches,
    interval_join,
    prune_redundant_rows,
)
from weirflow.operators.lookup import lookup
from weirflow.plans.enrichment.joins import Timing

CANDIDATE_BOUNDS = (5, 15, 30, 45, 60, 120)

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def _with_match_counts(
    facts: DataFrame, sessions: DataFrame, attributions: DataFrame, timing: Timing
) -> DataFrame:
    """Deduplicate ``facts``, adding each row's occurrence count (``copies``) and session and attribution match counts."""
    distinct_facts = facts.groupBy(*facts.columns).agg(F.count("*").alias("copies"))
    with_sessions = count_matches(
        distinct_facts, sessions, {"sessions": timing.sessions}
    )
    return count_matches(
        with_sessions, attributions, {"attributions": timing.attributions}
    )


def find_fanout_events(
    facts: DataFrame,
    sessions: DataFrame,
    attributions: DataFrame,
    timing: Timing = Timing(),
) -> DataFrame:
    """Return events that fan out into multiple rows when joined, with their match counts."""
    valid_facts = facts.filter(F.col("event_id").isNotNull()).select(
        "event_id", "event_ts", "user_id"
    )
    row_count, one = F.col("copies"), F.lit(1)
    events = (
        _with_match_counts(valid_facts, sessions, attributions, timing)
        .groupBy("event_id")
        .agg(
            F.sum(row_count).alias("fact_rows"),
            F.sum(row_count * F.col("sessions")).alias("session_matches"),
            F.sum(row_count * F.col("attributions")).alias("attribution_matches"),
            F.sum(
                row_count
                * F.greatest("sessions", one)
                * F.greatest("attributions", one)
            ).alias("joined_rows"),
        )
    )
    return events.filter(F.col("joined_rows") > 1)


def match_rates(
    facts: DataFrame,
    sessions: DataFrame,
    attributions: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    timing: Timing = Timing(),
) -> DataFrame:
    """Count the facts per day that match a session, an attribution, a customer, a product, and all four."""
    flagged_facts = facts
    for name, dimension in (("customer", customers), ("product", products)):
        key = f"{name}_id"
        flagged_facts = lookup(
            flagged_facts,
            dimension.select(key, F.lit(True).alias(f"has_{name}")),
            [key],
            keys_like=facts,
        )
    projected = flagged_facts.select(
        "event_id", "event_ts", "user_id", "has_customer", "has_product"
    )
    match_conditions = {
        "with_session": F.col("sessions") > 0,
        "with_attribution": F.col("attributions") > 0,
        "with_customer": F.col("has_customer"),
        "with_product": F.col("has_product"),
    }
    match_conditions["with_all"] = reduce(and_, match_conditions.values())
    return (
        _with_match_counts(projected, sessions, attributions, timing)
        .groupBy(utc_date("event_ts").alias("event_date"))
        .agg(
            F.sum("copies").alias("fact_count"),
            *(
                F.sum(F.when(condition, F.col("copies")).otherwise(0)).alias(name)
                for name, condition in match_conditions.items()
            ),
        )
    )


def evaluate_join_bounds(
    facts: DataFrame,
    sessions: DataFrame,
    attributions: DataFrame,
    bounds: Sequence[int] = CANDIDATE_BOUNDS,
) -> DataFrame:
    """Compute the matched fact count, pair count and maximum fan-out for each join and candidate bound."""
    timings = {
        bound: Timing(session_bound=bound, attribution_bound=bound) for bound in bounds
    }
    session_stats = _match_stats_by_bound(
        "session", facts, sessions, {bound: t.sessions for bound, t in timings.items()}
    )
    attribution_stats = _match_stats_by_bound(
        "attribution",
        facts,
        attributions,
        {bound: t.attributions for bound, t in timings.items()},
    )
    return session_stats.unionByName(attribution_stats)


def _match_stats_by_bound(
    side: str, facts: DataFrame, right: DataFrame, intervals: Mapping[int, Interval]
) -> DataFrame:
    first_interval = next(iter(intervals.values()))
    distinct_facts = facts.groupBy(first_interval.key, first_interval.left_time).agg(
        F.count("*").alias("copies")
    )
    with_counts = count_matches(
        distinct_facts,
        right,
        {f"within_{bound}": interval for bound, interval in intervals.items()},
    )
    bound_stats = []
    for bound in intervals:
        match_count = F.col(f"within_{bound}")
        row_count = F.col("copies")
        bound_stats.append(
            F.struct(
                F.lit(side).alias("side"),
                F.lit(bound).alias("bound_seconds"),
                F.sum(F.when(match_count > 0, row_count)).alias("matched_facts"),
                F.sum(match_count * row_count).alias("matched_pairs"),
                F.max(match_count).alias("max_matches"),
            )
        )
    return (
        with_counts.agg(F.array(*bound_stats).alias("entries"))
        .select(F.inline("entries"))
        .fillna(0)
    )


def find_orphan_keys(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Find foreign keys missing from their dimension table. Facts are pre-aggregated by key to avoid join skew."""

    def find_missing_keys(name: str, dimension: DataFrame) -> DataFrame:
        key = f"{name}_id"
        key_stats = (
            facts.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(
                F.count("*").alias("fact_count"),
                F.min("event_ts").alias("first_seen"),
                F.max("event_ts").alias("last_seen"),
            )
        )
        orphans = key_stats.join(dimension, key, "left_anti").withColumnRenamed(
            key, "missing_id"
        )
        return orphans.select(F.lit(name).alias("dimension"), "*")

    return find_missing_keys("customer", customers).unionByName(
        find_missing_keys("product", products)
    )


def daily_campaign_summary(events: DataFrame) -> DataFrame:
    """Aggregate enriched events by day, campaign, customer segment and product category. Expects one row per event."""
    event_date = utc_date("event_ts").alias("event_date")
    return events.groupBy(
        event_date, "campaign_id", "customer_segment", "product_category"
    ).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("session_id").alias("session_count"),
        F.sum("metric_value").alias("metric_total"),
    )


def campaign_reach(
    facts: DataFrame, attributions: DataFrame, timing: Timing = Timing()
) -> DataFrame:
    """Return approximate distinct user and customer counts and the first and last event time for each campaign."""
    pruned_attributions = prune_redundant_rows(
        attributions.filter(F.col("campaign_id").isNotNull()),
        timing.attributions,
        ["campaign_id"],
    )
    attributed_facts = interval_join(
        facts, pruned_attributions, timing.attributions, "inner"
    )
    return attributed_facts.groupBy("campaign_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", _SKETCH_BITS)).alias(
            "user_reach"
        ),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", _SKETCH_BITS)).alias(
            "customer_reach"
        ),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
