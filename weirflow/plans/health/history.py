"""Reports on the history of streaming queries: incidents, runs, restarts and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.operators.quantiles import percentile_aggregates
from weirflow.operators.running import (
    max_before,
    running_count,
    with_running_aggregates,
)
from weirflow.plans.health.metrics import AlertLimits

TRIGGER_MS = 5_000


def find_backlog_incidents(
    reports: DataFrame, limits: AlertLimits = AlertLimits()
) -> DataFrame:
    """Return one row per streak of at least ``limits.max_streak`` consecutive backlogged reports in a run."""
    is_behind = F.col("is_behind")
    projected = reports.select(
        "run_id",
        "log_id",
        "logged_at",
        "query_name",
        "trigger_execution_ms",
        "is_behind",
    )
    with_counts = with_running_aggregates(
        projected, ["run_id"], ["log_id"], {"calm_reports": running_count(~is_behind)}
    )
    # Gaps and islands: group each streak with the recovery report that ends it, if there is one.
    streak_id = F.when(is_behind, F.col("calm_reports")).otherwise(
        F.col("calm_reports") - 1
    )
    backlogged_report = F.when(is_behind, F.struct("log_id", "logged_at", "query_name"))
    streaks = with_counts.groupBy("run_id", streak_id.alias("stretch")).agg(
        F.min(backlogged_report).alias("first"),
        F.max(backlogged_report).alias("last"),
        F.count_if(is_behind).alias("report_count"),
        F.max(F.when(is_behind, F.col("trigger_execution_ms"))).alias(
            "peak_trigger_ms"
        ),
        F.bool_or(~is_behind).alias("recovered"),
    )
    return streaks.filter(F.col("report_count") >= limits.max_streak).select(
        "run_id",
        F.col("first.log_id").alias("first_log_id"),
        F.col("last.log_id").alias("last_log_id"),
        "first.query_name",
        F.col("first.logged_at").alias("started_at"),
        F.col("last.logged_at").alias("ended_at"),
        "report_count",
        "peak_trigger_ms",
        "recovered",
    )


def summarize_runs(parsed_events: DataFrame) -> DataFrame:
    """Return each run's start and end times, report and input row counts, and status (failed, stopped or open)."""
    is_started, is_progress, is_terminated = (
        F.col("event_kind") == kind for kind in ("started", "progress", "terminated")
    )
    is_failed = is_terminated & F.col("exception").isNotNull()
    return parsed_events.groupBy("run_id").agg(
        F.min_by(
            "query_name", F.when(F.col("query_name").isNotNull(), F.col("log_id"))
        ).alias("query_name"),
        F.min(F.when(is_started, F.col("logged_at"))).alias("started_at"),
        F.max(F.when(is_terminated, F.col("logged_at"))).alias("ended_at"),
        F.when(F.bool_or(is_failed), "failed")
        .when(F.bool_or(is_terminated), "stopped")
        .otherwise("open")
        .alias("run_status"),
        F.count_if(is_progress).alias("report_count"),
        F.sum(F.when(is_progress, F.col("input_rows")).otherwise(0)).alias(
            "input_rows"
        ),
    )


def audit_restarts(reports: DataFrame) -> DataFrame:
    """Classify each query restart as resumed, skipped, reset or repeated, based on batch ID continuity."""
    runs = (
        reports.filter(F.col("query_id").isNotNull())
        .groupBy("query_id", "run_id")
        .agg(
            F.min("log_id").alias("first_log_id"),
            F.min_by("batch_id", "log_id").alias("first_batch_id"),
            F.max_by("batch_id", "log_id").alias("last_batch_id"),
        )
    )
    previous_run = max_before(F.struct("first_log_id", "run_id", "last_batch_id"))
    runs_with_previous = with_running_aggregates(
        runs, ["query_id"], ["first_log_id"], {"previous": previous_run}
    )
    first_batch_id = F.col("first_batch_id")
    previous_batch_id = F.col("previous.last_batch_id")
    restart_status = (
        F.when(F.try_subtract(first_batch_id, previous_batch_id) == 1, "resumed")
        .when(first_batch_id > previous_batch_id, "skipped")
        .when(first_batch_id == 0, "reset")
        .otherwise("repeated")
    )
    return runs_with_previous.filter(F.col("previous").isNotNull()).select(
        "query_id",
        "run_id",
        F.col("previous.run_id").alias("previous_run_id"),
        previous_batch_id.alias("previous_batch_id"),
        first_batch_id,
        restart_status.alias("verdict"),
    )


def summarize_trigger_latency(
    reports: DataFrame,
    trigger_ms: int = TRIGGER_MS,
    limits: AlertLimits = AlertLimits(),
) -> DataFrame:
    """Return latency percentiles per query name, with counts above the trigger interval and the alert threshold."""
    duration = F.col("trigger_execution_ms")
    return reports.groupBy("query_name").agg(
        F.count("*").alias("report_count"),
        F.count_if(duration > trigger_ms).alias("over_trigger_count"),
        F.count_if(duration > limits.max_trigger_ms).alias("over_alert_count"),
        *percentile_aggregates("trigger_execution_ms", "ms"),
    )
