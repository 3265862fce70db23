"""Parse logged query events into one row of health metrics per progress report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.functions.json_values import as_string, with_json_object
from weirflow.functions.numbers import read_double, read_whole_number
from weirflow.operators.running import (
    RunningAggregate,
    running_count,
    running_max,
    with_running_aggregates,
)

METRIC_COLUMNS = [
    "log_id",
    "run_id",
    "query_name",
    "batch_id",
    "input_rows_per_second",
    "processed_rows_per_second",
    "trigger_execution_ms",
    "state_rows_total",
]
HEALTH_SCHEMA = (
    "log_id bigint, run_id string, query_name string, batch_id bigint, input_rows_per_second double, "
    "processed_rows_per_second double, trigger_execution_ms bigint, state_rows_total bigint, "
    "backlog_streak bigint, latency_breach boolean, backlog_breach boolean"
)

_PAYLOAD_SCHEMA = """struct<
    id: variant, runId: variant, name: variant, exception: string,
    batchId: string, numInputRows: string, processedRowsPerSecond: string,
    durationMs: struct<triggerExecution: string>,
    sources: array<struct<inputRowsPerSecond: string>>,
    stateOperators: array<struct<numRowsTotal: string>>
>"""


@dataclass(frozen=True)
class AlertLimits:
    """Alert when trigger latency exceeds ``max_trigger_ms`` or the backlog streak is at least ``max_streak`` reports."""

    max_trigger_ms: int = 45_000
    max_streak: int = 6


def _parse_count(text: Column) -> Column:
    return F.coalesce(read_whole_number(text), F.lit(0))


def _parse_rate(text: Column) -> Column:
    """Parse a rate, defaulting to 0. "NaN", which Spark reports when no time has elapsed, becomes null (unknown)."""
    return F.when(text == "NaN", None).otherwise(
        F.coalesce(read_double(text), F.lit(0.0))
    )


def parse_events(events: DataFrame) -> DataFrame:
    """Parse event payloads into columns, keeping only JSON objects that have a run ID.

    ``is_behind`` marks a backlogged report: its input rate exceeds its processing rate, compared before rounding.
    """
    payload = F.col("_payload")
    input_rate = F.aggregate(
        F.coalesce(payload["sources"]["inputRowsPerSecond"], F.array()),
        F.lit(0.0),
        lambda total, text: total + _parse_rate(text),
    )
    state_rows = F.aggregate(
        payload["stateOperators"]["numRowsTotal"],
        F.lit(0).cast("bigint"),
        lambda total, text: F.try_add(total, _parse_count(text)),
    )
    parsed = with_json_object(
        events, "_payload", F.col("payload"), _PAYLOAD_SCHEMA
    ).withColumns(
        {
            "_input_rate": input_rate,
            "_processed_rate": _parse_rate(payload["processedRowsPerSecond"]),
        }
    )
    return parsed.select(
        "log_id",
        "logged_at",
        "event_kind",
        as_string(payload["id"]).alias("query_id"),
        as_string(payload["runId"]).alias("run_id"),
        as_string(payload["name"]).alias("query_name"),
        payload["exception"].alias("exception"),
        _parse_count(payload["batchId"]).alias("batch_id"),
        _parse_count(payload["numInputRows"]).alias("input_rows"),
        F.round("_input_rate", 3).alias("input_rows_per_second"),
        F.round("_processed_rate", 3).alias("processed_rows_per_second"),
        F.coalesce(F.col("_input_rate") > F.col("_processed_rate"), F.lit(False)).alias(
            "is_behind"
        ),
        _parse_count(payload["durationMs"]["triggerExecution"]).alias(
            "trigger_execution_ms"
        ),
        F.coalesce(state_rows, F.lit(0)).alias("state_rows_total"),
    ).filter(F.col("run_id").isNotNull())


def parse_progress_reports(
    events: DataFrame, query_name: str | None = None
) -> DataFrame:
    """Parse progress events, optionally filtering by ``query_name``."""
    reports = parse_events(events.filter(F.col("event_kind") == "progress"))
    return (
        reports
        if query_name is None
        else reports.filter(F.col("query_name") == query_name)
    )


def streak_window_passes() -> (
    tuple[dict[str, RunningAggregate], dict[str, RunningAggregate]]
):
    """Return the window passes for ``report_no`` and ``last_calm_no`` (the latest non-backlogged ``report_no``, or 0)."""
    last_caught_up_no = running_max(
        F.when(F.col("is_behind"), 0).otherwise(F.col("report_no"))
    )
    return {"report_no": running_count()}, {"last_calm_no": last_caught_up_no}


def streak_length() -> Column:
    """Return the number of consecutive backlogged reports. Requires the columns from ``streak_window_passes``."""
    return F.col("report_no") - F.col("last_calm_no")


def with_streaks(reports: DataFrame) -> DataFrame:
    """Return each report's metrics with the per-run ``backlog_streak`` and the ``streak_window_passes`` columns."""
    numbered = with_running_aggregates(
        reports.select(*METRIC_COLUMNS, "is_behind"),
        ["run_id"],
        ["log_id"],
        *streak_window_passes(),
    )
    return numbered.withColumn("backlog_streak", streak_length())


def breach_flags(streak: Column, limits: AlertLimits) -> dict[str, Column]:
    """Build the ``latency_breach`` and ``backlog_breach`` expressions for the given streak column."""
    return {
        "latency_breach": F.col("trigger_execution_ms") > limits.max_trigger_ms,
        "backlog_breach": streak >= limits.max_streak,
    }


def with_breach_flags(
    reports: DataFrame, limits: AlertLimits = AlertLimits()
) -> DataFrame:
    """Add breach flags to reports that have ``backlog_streak``. The result matches ``HEALTH_SCHEMA``."""
    return reports.select(*METRIC_COLUMNS, "backlog_streak").withColumns(
        breach_flags(F.col("backlog_streak"), limits)
    )


def filter_alerts(flagged_reports: DataFrame) -> DataFrame:
    """Return every report that breaches a threshold, with no alert suppression."""
    return flagged_reports.filter(F.col("latency_breach") | F.col("backlog_breach"))
