"""Stream health queries over ``listener_events``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirflow.plans import CUTOFF
from weirflow.plans.health import forecasts, history, metrics, monitor
from weirflow.sources.inputs import load
from weirflow.sources.replay import Replay, compute_quantile_boundaries, release_slices
from weirflow.sources.tables import Table, repartition_small_scan
from weirflow.streaming.listeners import EventRecorder
from weirflow.streaming.runner import StreamOptions, run_replay, await_query
from weirflow.streaming.sinks import start_append_sink
from weirflow.workspace import create_working_folder, create_working_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(load(spark, data_dir, "listener_events"), "log_id")


def _load_progress_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.parse_progress_reports(_events(spark, data_dir))


def progress_metrics(
    spark: SparkSession, data_dir: str, query_name: str | None = None
) -> DataFrame:
    """Return health metrics for each progress report, optionally filtered by ``query_name``."""
    return metrics.parse_progress_reports(_events(spark, data_dir), query_name).select(
        *metrics.METRIC_COLUMNS
    )


def progress_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every report that breached the latency or backlog streak threshold."""
    return metrics.filter_alerts(
        metrics.with_breach_flags(
            metrics.with_streaks(_load_progress_reports(spark, data_dir))
        )
    )


def monitor_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay the event log through the streaming monitor into the namespace ``target``, and return its metrics."""
    events = load(spark, data_dir, "listener_events")
    replay = Replay(events, "log_id")
    namespace = target or create_working_folder(spark, "monitor")
    health_table = Table.within(
        spark, namespace, "health", StructType.fromDDL(metrics.HEALTH_SCHEMA)
    )
    alerts_table = Table.within(spark, namespace, "alerts")
    stream = repartition_small_scan(replay.inbox.stream(), "log_id", events)
    run_replay(
        monitor.start_monitor(
            stream, health_table, alerts_table, StreamOptions.running_replay(spark)
        ),
        release_slices(replay),
    )
    return health_table.read_or_empty()


def progress_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy ``fact_events`` with a restart halfway through, and summarize the recorded listener events."""
    name = "fact_copy"
    facts = load(spark, data_dir, "fact_events")
    replay = Replay(
        facts, "arrived_at", compute_quantile_boundaries(facts, "arrived_at", 2)
    )
    target_table = create_working_table(spark, "facts")
    events_table = create_working_table(spark, "query-events")
    options = StreamOptions.catch_up(facts)
    with EventRecorder(name, events_table):
        for _ in release_slices(replay):
            await_query(
                start_append_sink(
                    replay.inbox.stream(options.max_batch_bytes),
                    target_table,
                    name,
                    options,
                )
            )
    kind = F.col("event_kind")
    return metrics.parse_events(events_table.read()).agg(
        F.max("query_name").alias("query_name"),
        F.count_if(kind == "started").alias("started_count"),
        F.count_if(kind == "terminated").alias("terminated_count"),
        F.count_distinct("run_id").alias("run_count"),
        F.count_distinct("query_id").alias("query_count"),
        F.sum("input_rows").alias("input_rows"),
        F.count_if(kind == "progress").alias("report_count"),
    )


def backlog_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group backlog alerts into incidents with a start time, end time and peak trigger latency."""
    return history.find_backlog_incidents(_load_progress_reports(spark, data_dir))


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each query run's start and end times, input row count and status."""
    return history.summarize_runs(metrics.parse_events(_events(spark, data_dir)))


def restart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each restarted query resumed where its previous run stopped."""
    return history.audit_restarts(_load_progress_reports(spark, data_dir))


def trigger_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trigger latency percentiles for each query."""
    return history.summarize_trigger_latency(_load_progress_reports(spark, data_dir))


def state_growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend to each run's state size to help detect unbounded state growth."""
    return forecasts.forecast_state_growth(_load_progress_reports(spark, data_dir))


def trigger_capacity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each query's fixed overhead, per-row cost and the batch size that would raise a latency alert."""
    return forecasts.estimate_trigger_capacity(_load_progress_reports(spark, data_dir))


def alert_early_warning(
    spark: SparkSession, data_dir: str, train_cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the risk of an alert within six reports, training on reports logged before ``train_cutoff``."""
    return forecasts.predict_alert_risk(
        _load_progress_reports(spark, data_dir), train_cutoff
    )
