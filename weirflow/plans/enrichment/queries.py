"""Enrichment queries over the three event tables and the two dimension tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirflow.functions.times import MICROS_PER_SECOND
from weirflow.operators.compaction import DailyTable
from weirflow.operators.records import RecordFunction, transform_records, unchanged
from weirflow.plans import AS_OF, CUTOFF
from weirflow.plans.enrichment import jobs, joins, lateness, reports
from weirflow.session import run_concurrently
from weirflow.sources.inputs import get_input_table, load
from weirflow.sources.replay import (
    Replay,
    compute_quantile_boundaries,
    release_slices,
    estimate_slice_count,
)
from weirflow.sources.tables import repartition_small_scan
from weirflow.streaming.runner import StreamOptions, await_query
from weirflow.streaming.sinks import start_append_sink, start_foreach_batch_sink
from weirflow.workspace import resolve_output_table

ENRICHED_SCHEMA = """
    event_id bigint, event_ts timestamp, user_id bigint, customer_id bigint, product_id bigint, metric_value double,
    session_id bigint, session_ts timestamp, session_channel string, campaign_id bigint, attribution_ts timestamp,
    customer_segment string, customer_status string, product_category string, product_family string,
    processed_at timestamp, arrived_at timestamp
"""


def _load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "fact_events")


def _streams(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        load(spark, data_dir, name)
        for name in ("fact_events", "session_events", "attribution_events")
    ]


def _load_dimensions(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [load(spark, data_dir, name) for name in ("dim_customer", "dim_product")]


def session_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each fact to the same user's sessions within 30 seconds before or after it."""
    facts = _load_facts(spark, data_dir).select("event_id", "event_ts", "user_id")
    return joins.join_sessions(facts, load(spark, data_dir, "session_events"))


def attribution_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each fact to its attributions up to 45 seconds after it."""
    facts = _load_facts(spark, data_dir).select("event_id", "event_ts", "metric_value")
    return joins.join_attributions(facts, load(spark, data_dir, "attribution_events"))


def dimension_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each fact with the current customer and product attributes."""
    return joins.with_dimensions(
        _load_facts(spark, data_dir).select(*joins.FACT_COLUMNS),
        *_load_dimensions(spark, data_dir),
    )


def backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the enriched table in one batch, including late rows dropped by the streaming job."""
    facts, sessions, attributions = _streams(spark, data_dir)
    matches = joins.join_all_matches(facts, sessions, attributions)
    enriched = joins.with_processed_at(
        joins.with_dimensions(
            matches, *_load_dimensions(spark, data_dir), keys_like=facts
        ),
        AS_OF,
    )
    return resolve_output_table(spark, target).replace(
        enriched.select(*joins.ENRICHED_COLUMNS)
    )


def dimension_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current attributes for events enriched before their customer or product was last updated."""
    return joins.find_stale_facts(
        _load_facts(spark, data_dir), *_load_dimensions(spark, data_dir)
    )


def fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that fan out into multiple rows when joined."""
    return reports.find_fanout_events(*_streams(spark, data_dir))


def match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts per day that match each of the session, attribution, customer and product tables."""
    return reports.match_rates(
        *_streams(spark, data_dir), *_load_dimensions(spark, data_dir)
    )


def bound_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare match counts and fan-out across candidate join bounds."""
    return reports.evaluate_join_bounds(*_streams(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product IDs that are missing from the dimension tables."""
    return reports.find_orphan_keys(
        _load_facts(spark, data_dir), *_load_dimensions(spark, data_dir)
    )


def campaign_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, then report event, user, session and metric totals by day, campaign, segment and category."""
    facts, sessions, attributions = _streams(spark, data_dir)
    events = joins.select_preferred_matches(facts, sessions, attributions)
    return reports.daily_campaign_summary(
        joins.with_dimensions(
            events, *_load_dimensions(spark, data_dir), keys_like=facts
        )
    )


def campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and customers reached by each campaign."""
    return reports.campaign_reach(
        _load_facts(spark, data_dir), load(spark, data_dir, "attribution_events")
    )


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay percentiles per stream and day, for tuning watermark delays."""
    return lateness.delay_quantiles(lateness.union_arrivals(*_streams(spark, data_dir)))


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that arrived behind the enrichment job's watermark and may need a backfill."""
    return lateness.late_rows(lateness.union_arrivals(*_streams(spark, data_dir))).drop(
        "join_key"
    )


def late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the enriched row for each event affected by late data, ready to merge into the upsert job's target."""
    facts, sessions, attributions = _streams(spark, data_dir)
    events = lateness.reprocess_late_events(facts, sessions, attributions)
    enriched = joins.with_dimensions(
        events, *_load_dimensions(spark, data_dir), keys_like=facts
    )
    return joins.with_processed_at(enriched, AS_OF).select(
        *joins.ENRICHED_COLUMNS, "arrived_at"
    )


def upsert_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay the three streams through the upsert job in event-time order and return one row per event."""
    facts = _load_facts(spark, data_dir)
    boundaries = compute_quantile_boundaries(
        facts, "event_ts", estimate_slice_count(facts)
    )
    time_columns = {
        "fact_events": "event_ts",
        "session_events": "session_ts",
        "attribution_events": "attribution_ts",
    }
    replay_factories = [
        partial(Replay, load(spark, data_dir, name), time_col, boundaries)
        for name, time_col in time_columns.items()
    ]
    replays = run_concurrently(spark, replay_factories)
    dimensions = jobs.Dimensions(
        *(
            get_input_table(spark, data_dir, name)
            for name in ("dim_customer", "dim_product")
        )
    )
    job = jobs.EnrichmentJob(
        *(replay.inbox for replay in replays),
        dimensions,
        StreamOptions.replay(spark),
        clock=AS_OF,
    )
    table = resolve_output_table(spark, target).with_schema(ENRICHED_SCHEMA)
    for _ in release_slices(*replays):
        await_query(job.start_upsert(table))
    return jobs.enriched_events(table).read().drop("arrived_at")


def unmatched_flush(
    spark: SparkSession,
    data_dir: str,
    no_data_batches: bool = True,
    target: str | None = None,
) -> DataFrame:
    """Replay facts and attributions in event-time order and return the unattributed facts emitted so far.

    Facts remain in checkpointed state until the watermark passes their join bound. If ``no_data_batches``
    is false, facts whose bound was passed only by the final input batch also remain in state.
    """
    facts = _load_facts(spark, data_dir)
    attributions = load(spark, data_dir, "attribution_events")
    slice_count = estimate_slice_count(facts)
    fact_replay = Replay(
        facts, "event_ts", compute_quantile_boundaries(facts, "event_ts", slice_count)
    )
    attribution_replay = Replay(
        attributions,
        "attribution_ts",
        compute_quantile_boundaries(attributions, "attribution_ts", slice_count),
    )
    unattributed = jobs.build_unattributed_stream(
        fact_replay.inbox.stream(), attribution_replay.inbox.stream()
    )
    table = resolve_output_table(spark, target, unattributed.schema)
    options = StreamOptions.replay(spark, no_data_batches)
    for _ in release_slices(fact_replay, attribution_replay):
        await_query(
            start_append_sink(unattributed, table, "unattributed_facts", options)
        )
    return table.read_or_empty()


def record_hook(
    spark: SparkSession,
    data_dir: str,
    function: RecordFunction = unchanged,
    schema: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Stream every fact through a record-to-record ``function`` into a staging table with ``schema``."""
    facts = get_input_table(spark, data_dir, "fact_events")
    options = StreamOptions.catch_up(facts.read())
    stream = repartition_small_scan(
        facts.stream(options.max_batch_bytes), "arrived_at", facts.read()
    )
    records = transform_records(stream, function, schema)
    staging = resolve_output_table(spark, target, records.schema)
    await_query(start_append_sink(records, staging, "record_hook", options))
    return staging.read_or_empty()


def compacted_facts(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    target: str | None = None,
) -> DataFrame:
    """Append the facts to a table in arrival order, compact it by date at ``cutoff`` and at the end, and read it."""
    facts = _load_facts(spark, data_dir)
    cutoff_us = round(cutoff.timestamp() * MICROS_PER_SECOND)
    is_before_cutoff = F.col("arrived_at") < cutoff
    slice_count = estimate_slice_count(facts)
    boundaries_before = [
        min(boundary, cutoff_us)
        for boundary in compute_quantile_boundaries(
            facts.filter(is_before_cutoff), "arrived_at", slice_count
        )
    ]
    boundaries_after = [
        max(boundary, cutoff_us)
        for boundary in compute_quantile_boundaries(
            facts.filter(~is_before_cutoff), "arrived_at", slice_count
        )
    ]
    replay = Replay(
        facts, "arrived_at", [*boundaries_before, cutoff_us, *boundaries_after]
    )
    table = DailyTable(resolve_output_table(spark, target, facts.schema), "event_ts")
    options = StreamOptions.replay(spark)
    for slice_number, is_last in enumerate(release_slices(replay), 1):
        await_query(
            start_foreach_batch_sink(
                replay.inbox.stream(), table.append, "fact_append", options
            )
        )
        if slice_number == slice_count or is_last:
            table.compact()
    return table.read()
