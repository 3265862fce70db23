"""Ledger queries over ``erp_landing``, the history table of raw JSON lines."""

from __future__ import annotations

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from weirflow.plans import AS_OF, CUTOFF
from weirflow.plans.ledger import audits, jobs, layers
from weirflow.plans.ledger.layers import TRANSACTION_COLUMNS
from weirflow.sources import json_lines
from weirflow.sources.inputs import get_input_table, load
from weirflow.sources.replay import (
    WEEK,
    Replay,
    release_slices,
    compute_time_boundaries,
)
from weirflow.sources.tables import repartition_small_scan
from weirflow.streaming.runner import StreamOptions, run_replay, await_query
from weirflow.streaming.sinks import start_append_sink
from weirflow.workspace import resolve_output_table, create_working_folder

logger = logging.getLogger(__name__)

SCHEMA_CUTOFF = datetime(2024, 1, 8, tzinfo=UTC)


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(load(spark, data_dir, "erp_landing"), "line_id")


def _stream_lines(
    spark: SparkSession, data_dir: str, options: StreamOptions
) -> DataFrame:
    landing_table = get_input_table(spark, data_dir, "erp_landing")
    return repartition_small_scan(
        landing_table.stream(options.max_batch_bytes), "line_id", landing_table.read()
    )


def _build_staging(
    lines: DataFrame, observation: Observation | None = None
) -> DataFrame:
    return layers.build_staging_layer(
        layers.build_base_layer(layers.build_raw_layer(lines, AS_OF)), observation
    )


def base_transactions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the lines into a base table of typed transactions, counting data quality rule failures."""
    options = StreamOptions.catch_up(_load_lines(spark, data_dir))
    base = layers.build_base_layer(
        layers.build_raw_layer(_stream_lines(spark, data_dir, options), AS_OF),
        "quality",
    )
    transactions = base.select(
        "line_id", *TRANSACTION_COLUMNS, "currency", "ingested_at"
    )
    table = resolve_output_table(spark, target, transactions.schema)
    await_query(start_append_sink(transactions, table, "ledger_base", options))
    return table.read_or_empty()


def staging_features(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write transactions that have a customer ID to the staging table, adding an event date and a high-value flag."""
    quality_metrics = Observation()
    staged = _build_staging(_load_lines(spark, data_dir), quality_metrics)
    features = staged.select(
        "line_id", *TRANSACTION_COLUMNS, "event_date", "is_high_value"
    )
    staging = resolve_output_table(spark, target).replace(features)
    logger.info("Staging rules: %s", quality_metrics.get)
    return staging


def summary_full_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the daily customer summary table from the full history, overwriting any existing data."""
    lines = _load_lines(spark, data_dir)
    quality_metrics = Observation()
    summary_table = jobs.summary_table(resolve_output_table(spark, target))
    summary_table.replace(
        layers.build_summary_layer(_build_staging(lines), quality_metrics)
    )
    logger.info("Summary rules: %s", quality_metrics.get)
    return summary_table.read()


def summary_restatement(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    target: str | None = None,
) -> DataFrame:
    """Write the summary as of ``cutoff``, merge in the later lines, and return the changed rows."""
    lines = _load_lines(spark, data_dir)
    is_before_cutoff = F.col("landed_at") < cutoff
    summary_table = jobs.summary_table(resolve_output_table(spark, target))
    summary_table.replace(
        layers.build_summary_layer(_build_staging(lines.filter(is_before_cutoff)))
    )
    return jobs.merge_into_summary(
        _build_staging(lines.filter(~is_before_cutoff)), summary_table
    )


def summary_watermarked(
    spark: SparkSession,
    data_dir: str,
    close_after: str = "48 hours",
    step: timedelta = WEEK,
    target: str | None = None,
) -> DataFrame:
    """Build the summary with a watermark to bound state, and log how many late transactions were dropped.

    Each micro-batch covers one ``step`` of landing time.
    """
    lines = load(spark, data_dir, "erp_landing")
    replay = Replay(
        lines, "landed_at", compute_time_boundaries(lines, "landed_at", step)
    )
    raw = layers.build_raw_layer(replay.inbox.stream()).withColumn(
        "ingested_at", F.col("landed_at")
    )
    staging = layers.build_staging_layer(layers.build_base_layer(raw))
    summary_table = jobs.summary_table(resolve_output_table(spark, target))
    query = jobs.start_watermarked_summary(
        staging, summary_table, close_after, StreamOptions.running_replay(spark)
    )
    staged_count = run_replay(query, release_slices(replay)).counts["staged_lines"]
    summary = summary_table.read()
    aggregated_count = summary.agg(F.sum("transaction_count")).first()[0] or 0
    logger.info(
        "%d of %d transactions were dropped as late.",
        staged_count - aggregated_count,
        staged_count,
    )
    return summary


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each transaction by landing time."""
    return layers.get_latest_versions(
        layers.build_base_layer(
            layers.build_raw_layer(_load_lines(spark, data_dir), AS_OF)
        )
    )


def stream_dedup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream transactions into a table, dropping duplicates however late they arrive but keeping corrections."""
    options = StreamOptions.catch_up(_load_lines(spark, data_dir))
    base = layers.build_base_layer(
        layers.build_raw_layer(_stream_lines(spark, data_dir, options), AS_OF)
    )
    table = resolve_output_table(
        spark, target, base.select(*TRANSACTION_COLUMNS).schema
    )
    await_query(jobs.start_dedup(base, table, options))
    return table.read_or_empty()


def schema_infer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Infer the type of each field in the landed JSON and save the schema for later runs to reuse."""
    return json_lines.load_or_infer_schema(
        _load_lines(spark, data_dir), resolve_output_table(spark, target)
    )


def schema_evolution(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest the lines in weekly runs into a raw table with schema evolution, and return one row per stored value.

    ``added_week`` is the Monday of the week whose run determined the field's type. ``target`` is a directory.
    """
    lines = load(spark, data_dir, "erp_landing")
    output_dir = target or create_working_folder(spark, "raw")
    replay = Replay(
        lines, "landed_at", compute_time_boundaries(lines, "landed_at", WEEK)
    )
    raw = jobs.EvolvingRawTable(spark, f"{output_dir}/raw", f"{output_dir}/schema")
    options = StreamOptions.replay(spark)
    for _ in release_slices(replay):
        await_query(raw.follow(replay.inbox.stream(), options))
    field_values = raw.unfolded().withColumn("added_on", F.trunc("added_on", "week"))
    return field_values.withColumnRenamed("added_on", "added_week")


def schema_drift(
    spark: SparkSession, data_dir: str, cutoff: datetime = SCHEMA_CUTOFF
) -> DataFrame:
    """Report new fields and type mismatches from ``cutoff`` onward, against the schema inferred from earlier lines."""
    lines = _load_lines(spark, data_dir)
    is_before_cutoff = F.col("landed_at") < cutoff
    return audits.detect_schema_drift(
        lines.filter(~is_before_cutoff),
        json_lines.infer_schema(lines.filter(is_before_cutoff)),
    )


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checked and failed row counts per data quality rule and landing date."""
    return audits.build_expectation_report(_load_lines(spark, data_dir), clock=AS_OF)


def rejected_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every line that does not reach staging to a quarantine table, with its rejection reason."""
    return resolve_output_table(spark, target).replace(
        audits.find_rejected_lines(_load_lines(spark, data_dir))
    )


def cast_failures(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the amounts and timestamps that would silently be cast to null."""
    return audits.find_cast_failures(_load_lines(spark, data_dir), strict)


def file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts across layers for each landed file."""
    return audits.reconcile_files(_load_lines(spark, data_dir))
