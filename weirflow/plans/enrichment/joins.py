"""Fact enrichment joins, shared by the batch and streaming pipelines."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.functions.times import audit_time
from weirflow.operators.dedup import latest_by_key
from weirflow.operators.interval_join import Interval, interval_join, join_latest_match
from weirflow.operators.lookup import lookup

FACT_COLUMNS = [
    "event_id",
    "event_ts",
    "user_id",
    "customer_id",
    "product_id",
    "metric_value",
]
SESSION_COLUMNS = ["session_id", "session_ts", "session_channel"]
ATTRIBUTION_COLUMNS = ["campaign_id", "attribution_ts"]
CUSTOMER_COLUMNS = ["customer_segment", "customer_status"]
PRODUCT_COLUMNS = ["product_category", "product_family"]
DIMENSION_COLUMNS = [*CUSTOMER_COLUMNS, *PRODUCT_COLUMNS]
ENRICHED_COLUMNS = [
    *FACT_COLUMNS,
    *SESSION_COLUMNS,
    *ATTRIBUTION_COLUMNS,
    *DIMENSION_COLUMNS,
    "processed_at",
]

# Sort order (descending) for deduplicating an event's joined rows: keep the latest version of the fact, with
# its latest session and attribution. The remaining columns are deterministic tie-breakers.
MATCH_PRIORITY_COLUMNS = [
    "arrived_at",
    "session_ts",
    "attribution_ts",
    "event_ts",
    "metric_value",
    "user_id",
    "customer_id",
    "product_id",
    "session_id",
    "session_channel",
    "campaign_id",
]


@dataclass(frozen=True)
class Timing:
    """Interval join bounds and per-stream watermark delays, in seconds."""

    session_bound: int = 30
    attribution_bound: int = 45
    fact_watermark: int = 30
    session_watermark: int = 30
    attribution_watermark: int = 45

    @property
    def sessions(self) -> Interval:
        """Session join condition: same ``user_id``, within ``session_bound`` seconds before or after the fact."""
        return Interval(
            "user_id",
            "event_ts",
            "session_ts",
            before=self.session_bound,
            after=self.session_bound,
        )

    @property
    def attributions(self) -> Interval:
        """Attribution join condition: same ``event_id``, up to ``attribution_bound`` seconds after the fact."""
        return Interval(
            "event_id",
            "event_ts",
            "attribution_ts",
            before=0,
            after=self.attribution_bound,
        )


def join_sessions(
    facts: DataFrame, sessions: DataFrame, timing: Timing = Timing()
) -> DataFrame:
    """Left join facts to sessions, returning one row per match. Unmatched facts appear once, with nulls."""
    return interval_join(
        facts, sessions.select("user_id", *SESSION_COLUMNS), timing.sessions
    )


def join_attributions(
    facts: DataFrame, attributions: DataFrame, timing: Timing = Timing()
) -> DataFrame:
    """Left join facts to attributions, returning one row per match. Unmatched facts appear once, with nulls."""
    return interval_join(
        facts,
        attributions.select("event_id", *ATTRIBUTION_COLUMNS),
        timing.attributions,
    )


def join_all_matches(
    facts: DataFrame,
    sessions: DataFrame,
    attributions: DataFrame,
    timing: Timing = Timing(),
) -> DataFrame:
    """Left join each fact to every combination of its matching sessions and attributions.

    Sessions are joined last because hot users cause the most fan-out. This keeps it out of shuffles and join state.
    """
    return join_sessions(
        join_attributions(facts, attributions, timing), sessions, timing
    )


def with_best_matches(
    facts: DataFrame,
    sessions: DataFrame,
    attributions: DataFrame,
    timing: Timing = Timing(),
) -> DataFrame:
    """Add the latest matching session and attribution to each distinct fact, without join fan-out.

    The two matches are independent for a given fact, so each is selected separately.
    """
    with_session = join_latest_match(
        facts.distinct(), sessions, timing.sessions, ["session_id", "session_channel"]
    )
    return join_latest_match(
        with_session, attributions, timing.attributions, ["campaign_id"]
    )


def select_preferred_matches(
    facts: DataFrame,
    sessions: DataFrame,
    attributions: DataFrame,
    timing: Timing = Timing(),
) -> DataFrame:
    """Return the highest-priority ``join_all_matches`` row for each event with a non-null ID and timestamp."""
    valid_facts = facts.filter(
        F.col("event_id").isNotNull() & F.col("event_ts").isNotNull()
    )
    return latest_by_key(
        with_best_matches(valid_facts, sessions, attributions, timing),
        ["event_id"],
        MATCH_PRIORITY_COLUMNS,
    )


def with_dimensions(
    df: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add customer and product attributes, or nulls for unmatched keys. See ``lookup`` for ``keys_like``."""
    keys_like = df if keys_like is None else keys_like
    with_customer = lookup(
        df,
        customers.select("customer_id", *CUSTOMER_COLUMNS),
        ["customer_id"],
        keys_like,
    )
    return lookup(
        with_customer,
        products.select("product_id", *PRODUCT_COLUMNS),
        ["product_id"],
        keys_like,
    )


def with_processed_at(df: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Add the ``processed_at`` audit timestamp."""
    return df.withColumn("processed_at", audit_time(clock))


def find_stale_facts(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return events whose customer or product was updated after they arrived, with the current attributes."""
    dimension_keys = ["customer_id", "product_id"]
    valid_facts = facts.filter(F.col("event_id").isNotNull()).select(
        "event_id", "arrived_at", *dimension_keys
    )
    latest_facts = latest_by_key(
        valid_facts, ["event_id"], ["arrived_at", *dimension_keys]
    )
    is_stale = F.coalesce(F.col("updated_at") > F.col("arrived_at"), F.lit(False))
    for name, dimension in (("customer", customers), ("product", products)):
        latest_facts = lookup(latest_facts, dimension, [f"{name}_id"], keys_like=facts)
        latest_facts = latest_facts.withColumn(f"{name}_stale", is_stale).drop(
            "updated_at"
        )
    stale_facts = latest_facts.filter(F.col("customer_stale") | F.col("product_stale"))
    return stale_facts.select(
        "event_id",
        *dimension_keys,
        "customer_stale",
        "product_stale",
        *DIMENSION_COLUMNS,
    )
