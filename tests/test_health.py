"""Tests for the stream health monitors and the approximate health queries."""

import json
import logging

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    StreamingSource,
    assert_tail_summary,
    timestamp_at,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
    fetch_sql_rows,
)
from weirflow.plans import CUTOFF
from weirflow.plans.health import forecasts, history, metrics, monitor, queries, sql
from weirflow.sources.inputs import load
from weirflow.sources.tables import Table
from weirflow.streaming.listeners import EventRecorder
from weirflow.streaming.runner import await_query
from weirflow.streaming.sinks import start_append_sink


def progress(run_id, is_backlogged, trigger_ms=10):
    return {
        "runId": run_id,
        "batchId": 0,
        "processedRowsPerSecond": 2.0,
        "sources": [
            {"inputRowsPerSecond": 1.0},
            {"inputRowsPerSecond": 1.5 if is_backlogged else 1.0},
        ],
        "stateOperators": [],
        "durationMs": {"triggerExecution": trigger_ms},
    }


def make_progress_log_row(log_id, *progress_args):
    return (
        log_id,
        timestamp_at(log_id),
        "progress",
        json.dumps(progress(*progress_args)),
    )


def test_backlog_streaks_persist_across_restarts_and_batches_without_reports_for_the_run(
    spark, tmp_path, once
):
    source = StreamingSource(spark, tmp_path / "events", "listener_events")
    health_table = Table(spark, f"{tmp_path}/health")
    alerts_table = Table(spark, f"{tmp_path}/alerts")
    batches = [
        [
            make_progress_log_row(2, "a", True),
            make_progress_log_row(1, "a", True),
            make_progress_log_row(3, "b", True),
        ],
        [make_progress_log_row(4, "b", False, 45_001)],
        [
            make_progress_log_row(5, "a", True),
            make_progress_log_row(6, "a", False),
            make_progress_log_row(7, "a", True),
            make_progress_log_row(8, "b", True),
        ],
    ]

    for events in batches:
        source.add(*events)
        await_query(
            monitor.start_monitor(
                source.table.stream(),
                health_table,
                alerts_table,
                once,
                metrics.AlertLimits(max_streak=3),
            )
        )

    streaks = collect_sorted_rows(
        health_table.read().select("log_id", "backlog_streak")
    )
    assert [streak for _, streak in streaks] == [1, 2, 1, 0, 3, 0, 1, 1]
    assert collect_sorted_rows(
        alerts_table.read().select("log_id", "latency_breach", "backlog_breach")
    ) == [
        (4, True, False),
        (5, False, True),
    ]
    source.add(make_progress_log_row(0, "b", False))
    with pytest.raises(StreamingQueryException, match="has log_id 0 after 8"):
        await_query(
            monitor.start_monitor(
                source.table.stream(), health_table, alerts_table, once
            )
        )


def test_incident_requires_at_least_six_consecutive_backlogged_reports(spark):
    backlog_flags = [True] * 5 + [False] + [True] * 7 + [False] + [True] * 6
    events_df = create_df(
        spark,
        "listener_events",
        [
            make_progress_log_row(i, "a", flag, i)
            for i, flag in enumerate(backlog_flags, 1)
        ],
    )

    incidents_df = history.find_backlog_incidents(
        metrics.parse_progress_reports(events_df)
    )

    actual_df = incidents_df.select(
        "first_log_id", "last_log_id", "report_count", "peak_trigger_ms", "recovered"
    )
    assert collect_sorted_rows(actual_df) == [
        (7, 13, 7, 13, True),
        (15, 20, 6, 20, False),
    ]


def test_health_logger_alerts_above_latency_threshold_and_from_sixth_backlogged_batch(
    spark, caplog
):
    health_logger = monitor.HealthLogger(spark, "watched")

    with caplog.at_level(logging.WARNING, "weirflow"):
        for report in [
            progress("a", False, 45_000),
            progress("a", False, 45_001),
            *[progress("a", True)] * 7,
        ]:
            health_logger.on_event("progress", report)

    alerts = [json.loads(message) for message in caplog.messages]
    breaches = [(alert["latency_breach"], alert["backlog_streak"]) for alert in alerts]
    assert breaches == [(True, 0), (False, 6), (False, 7)]


def test_event_recorder_records_only_named_query_while_registered(
    spark, tmp_path, once
):
    source = StreamingSource(spark, tmp_path / "in", "id int")
    events_table = Table(spark, f"{tmp_path}/events")

    def run_query(name):
        source.add((1,))
        await_query(
            start_append_sink(
                source.table.stream(), Table(spark, f"{tmp_path}/{name}"), name, once
            )
        )

    with EventRecorder("watched", events_table, flush_every=2):
        run_query("other")
        run_query("watched")
    run_query("watched")

    recorded_df = metrics.parse_events(events_table.read()).select(
        "log_id", "event_kind", "input_rows"
    )
    assert collect_sorted_rows(recorded_df) == [
        (1, "started", 0),
        (2, "progress", 2),
        (3, "terminated", 0),
    ]


def test_progress_capture_counts_all_input_rows_across_two_runs(spark, data_dir, duck):
    [(fact_count,)] = fetch_sql_rows(duck, "SELECT count(*) FROM fact_events")

    [summary] = collect_sorted_rows(queries.progress_capture(spark, data_dir))

    assert summary[:-1] == ("fact_copy", 2, 2, 2, 1, fact_count)


def test_trigger_latency_quantiles_have_expected_ranks(spark, data_dir, duck):
    exact_sql = f"""{sql.REPORTS_CTE}
        SELECT query_name, count(*), count(*) FILTER (trigger_execution_ms > 5000), count(*) FILTER (latency_breach),
            list(trigger_execution_ms)
        FROM reports GROUP BY query_name"""

    actual_rows = collect_sorted_rows(
        queries.trigger_latency_quantiles(spark, data_dir)
    )

    for row, (*counts, durations) in zip(
        actual_rows, fetch_sql_rows(duck, exact_sql), strict=True
    ):
        assert list(row[:4]) == counts
        assert_tail_summary(row[4:], durations)


def test_early_warning_meets_minimum_auc_on_holdout_set(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_sql = f"""{sql.REPORTS_CTE}
        SELECT log_id, run_id, coalesce(bool_or(latency_breach OR backlog_breach) OVER (
            PARTITION BY run_id ORDER BY log_id ROWS BETWEEN 1 FOLLOWING AND 6 FOLLOWING), false)
        FROM reports QUALIFY logged_at >= '2024-01-22' AND NOT (latency_breach OR backlog_breach)"""

    predictions = collect_sorted_rows(queries.alert_early_warning(spark, data_dir))

    assert [row[:3] for row in predictions] == fetch_sql_rows(
        connect_duckdb(data_dir), labels_sql
    )
    assert all(0 <= row[3] <= 1 for row in predictions)
    positive_scores, negative_scores = (
        np.array([row[3] for row in predictions if row[2] == label])
        for label in (True, False)
    )
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert roc_auc >= 0.75


def test_alert_risk_does_not_depend_on_future_reports(spark, data_dir):
    reports_df = metrics.parse_progress_reports(
        load(spark, data_dir, "listener_events")
    )
    median_log_id = (
        reports_df.filter(F.col("logged_at") >= CUTOFF)
        .agg(F.median("log_id"))
        .first()[0]
    )

    def collect_risk_scores(df):
        return collect_sorted_rows(
            forecasts.predict_alert_risk(df, CUTOFF)
            .filter(F.col("log_id") <= median_log_id)
            .select("log_id", "risk")
        )

    assert collect_risk_scores(
        reports_df.filter(
            (F.col("logged_at") < CUTOFF) | (F.col("log_id") <= median_log_id)
        )
    ) == collect_risk_scores(reports_df)


def test_alert_risk_is_scored_without_training_data(spark):
    events_df = create_df(
        spark,
        "listener_events",
        [make_progress_log_row(log_id, "a", True, 0) for log_id in range(3)],
    )

    predictions_df = forecasts.predict_alert_risk(
        metrics.parse_progress_reports(events_df), timestamp_at(0)
    )

    assert collect_sorted_rows(predictions_df.select("risk")) == [
        (1 / 6,),
        (2 / 6,),
        (3 / 6,),
    ]
