"""Live monitoring of a single query through an in-process listener, or of many queries through their event log."""

from __future__ import annotations

import json
import logging
import math
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirflow.operators.dedup import latest_by_key
from weirflow.operators.lookup import lookup
from weirflow.plans.health import metrics
from weirflow.plans.health.metrics import AlertLimits
from weirflow.session import run_concurrently
from weirflow.sources.micro_batches import BatchId, append_batch
from weirflow.sources.tables import Table
from weirflow.streaming.listeners import NamedQueryListener
from weirflow.streaming.order import validate_order
from weirflow.streaming.runner import StreamOptions
from weirflow.streaming.sinks import start_foreach_batch_sink
from weirflow.streaming.state import BatchStateStore

logger = logging.getLogger(__name__)


class HealthLogger(NamedQueryListener):
    """Logs a query's start, batch metrics and termination as JSON lines, with a warning for every threshold breach."""

    def __init__(
        self, spark: SparkSession, query_name: str, limits: AlertLimits = AlertLimits()
    ) -> None:
        super().__init__(spark, query_name)
        self._limits = limits
        self._streak = 0

    def on_event(self, kind: str, payload: dict[str, Any]) -> None:
        if kind != "progress":
            self._streak = 0
            self._log(logging.INFO, kind, payload)
            return
        health_metrics = self._measure(payload)
        self._log(logging.INFO, kind, health_metrics)
        breaches = {
            "latency_breach": health_metrics["trigger_execution_ms"]
            > self._limits.max_trigger_ms,
            "backlog_breach": self._streak >= self._limits.max_streak,
        }
        if any(breaches.values()):
            self._log(logging.WARNING, "alert", health_metrics | breaches)

    def _measure(self, report: dict[str, Any]) -> dict[str, Any]:
        input_rate = math.fsum(
            source.get("inputRowsPerSecond", 0.0) for source in report["sources"]
        )
        processed_rate = report.get("processedRowsPerSecond", 0.0)
        self._streak = self._streak + 1 if input_rate > processed_rate else 0
        return {
            "batch_id": report["batchId"],
            "input_rows_per_second": round(input_rate, 3),
            "processed_rows_per_second": round(processed_rate, 3),
            "trigger_execution_ms": report["durationMs"].get("triggerExecution", 0),
            "state_rows_total": sum(
                operator["numRowsTotal"] for operator in report["stateOperators"]
            ),
            "backlog_streak": self._streak,
        }

    def _log(self, level: int, event: str, details: dict[str, Any]) -> None:
        logger.log(
            level,
            "%s",
            json.dumps({"event": event, "query_name": self.query_name, **details}),
        )


def start_monitor(
    events: DataFrame,
    health_table: Table,
    alerts_table: Table,
    options: StreamOptions,
    limits: AlertLimits = AlertLimits(),
) -> StreamingQuery:
    """Start a query that appends each report's metrics to ``health_table`` and any breaches to ``alerts_table``.

    The job fails if a report arrives in a later micro-batch than a report from the same run with a higher ``log_id``.
    """
    name = "stream_monitor"
    state_store = BatchStateStore(
        f"{options.checkpoint}/{name}_runs",
        "run_id string, open_streak bigint, last_log_id bigint",
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        previous_state = state_store.before(batch_df.sparkSession, batch_id.number)
        reports = metrics.with_streaks(metrics.parse_progress_reports(batch_df))
        validate_order(reports, previous_state, "run_id", "log_id")
        streak_offset = F.coalesce(
            F.when(F.col("last_calm_no") == 0, F.col("open_streak")), F.lit(0)
        )
        adjusted_reports = lookup(reports, previous_state, ["run_id"]).withColumn(
            "backlog_streak", F.col("backlog_streak") + streak_offset
        )
        flagged_reports = append_batch(
            health_table, metrics.with_breach_flags(adjusted_reports, limits), batch_id
        )
        combined_state = previous_state.union(
            flagged_reports.select("run_id", "backlog_streak", "log_id")
        )
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: append_batch(
                    alerts_table, metrics.filter_alerts(flagged_reports), batch_id
                ),
                lambda: state_store.save(
                    latest_by_key(combined_state, ["run_id"], ["last_log_id"]),
                    batch_id.number,
                ),
            ],
        )

    return start_foreach_batch_sink(events, process_batch, name, options)
