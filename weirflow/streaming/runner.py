"""Utilities for running named, checkpointed streaming queries and reporting their metrics."""

from __future__ import annotations

import json
import logging
import threading
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from weirflow.session import overriding, get_parallelism
from weirflow.sources.filesystem import SharedPath
from weirflow.sources.tables import Table, estimate_size_bytes
from weirflow.workspace import create_working_folder

logger = logging.getLogger(__name__)

_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_FS_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_CATCH_UP_BYTES_PER_TASK = 128 << 20
_CATCH_UP_BATCHES = 4
_POLL_INTERVAL_SECONDS = 10
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Run options for a streaming job. Restarting with the same ``checkpoint`` resumes where the job stopped.

    Attributes:
        checkpoint: Checkpoint root on shared storage. Each query uses a subfolder named after it.
        trigger: Trigger interval, or ``None`` to process all available data and then stop.
        idle_batches: Whether to run a no-data micro-batch after the watermark advances.
            If disabled, rows buffered by an outer join are not emitted until more input arrives.
        max_batch_bytes: Approximate limit on the bytes read from each source per micro-batch.
        state_partitions: Partitions per stateful operator, fixed at first start. Defaults to the session's parallelism.
    """

    checkpoint: str
    trigger: str | None = "5 seconds"
    idle_batches: bool = True
    max_batch_bytes: int | None = None
    state_partitions: int | None = None

    @classmethod
    def catch_up(cls, history_df: DataFrame) -> StreamOptions:
        """Return options for backfilling ``history_df`` from a new checkpoint in a few large micro-batches."""
        spark = history_df.sparkSession
        batch_bytes = max(
            get_parallelism(spark) * _CATCH_UP_BYTES_PER_TASK,
            estimate_size_bytes(history_df) // _CATCH_UP_BATCHES,
        )
        return cls(
            create_working_folder(spark, "checkpoint"),
            trigger=None,
            max_batch_bytes=batch_bytes,
        )

    @classmethod
    def replay(cls, spark: SparkSession, idle_batches: bool = True) -> StreamOptions:
        """Return options for a replay from a new checkpoint. Each slice is unsorted, so it is read in one micro-batch."""
        return cls(
            create_working_folder(spark, "checkpoint"),
            trigger=None,
            idle_batches=idle_batches,
        )

    @classmethod
    def running_replay(cls, spark: SparkSession) -> StreamOptions:
        """Return options for a query that stays active while ``run_replay`` releases slices to it."""
        return cls(
            create_working_folder(spark, "checkpoint"), trigger="50 milliseconds"
        )


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    name: str,
    options: StreamOptions,
    target: Table | None = None,
) -> StreamingQuery:
    """Start ``writer`` as the query ``name``. The query gets its own copy of the config; the session's is unchanged."""
    trigger = (
        {"availableNow": True}
        if options.trigger is None
        else {"processingTime": options.trigger}
    )
    writer = (
        writer.queryName(name)
        .option("checkpointLocation", f"{options.checkpoint}/{name}")
        .trigger(**trigger)
    )
    with _query_start_lock, overriding(spark, _build_query_conf(spark, options)):
        if target is None:
            return writer.start()
        writer = writer.format("parquet")
        return (
            writer.start(target.location)
            if target.is_path
            else writer.toTable(target.location)
        )


def _build_query_conf(spark: SparkSession, options: StreamOptions) -> dict[str, str]:
    """Build the Spark config for ``options``, with state store defaults for keys that the session has not set."""
    provider_key = f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass"
    defaults = {provider_key: _ROCKSDB_PROVIDER}
    if spark.conf.get(provider_key, _ROCKSDB_PROVIDER) == _ROCKSDB_PROVIDER:
        # Checkpoint only the changelog, and keep join state in one store per partition instead of four.
        defaults[
            f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled"
        ] = "true"
        defaults[f"{_STREAMING_CONF_PREFIX}.join.stateFormatVersion"] = "3"
    if SharedPath(spark, options.checkpoint).uri().startswith("file:"):
        # A mounted file system renames atomically, and Hadoop already checksums its files. Spark's
        # default file manager would spawn several shell commands for each checkpoint file there.
        defaults[f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass"] = (
            _FS_CHECKPOINT_FILE_MANAGER
        )
        defaults[f"{_STREAMING_CONF_PREFIX}.checkpoint.fileChecksum.enabled"] = "false"
    return {key: spark.conf.get(key, default) for key, default in defaults.items()} | {
        f"{_STREAMING_CONF_PREFIX}.noDataMicroBatches.enabled": str(
            options.idle_batches
        ).lower(),
        "spark.sql.shuffle.partitions": str(
            options.state_partitions or get_parallelism(spark)
        ),
    }


@dataclass
class RunReport:
    """Metrics for a single run of a query.

    Attributes:
        batches: Number of completed micro-batches.
        late_rows: Number of rows dropped by the watermark, as counted by the stateful operators:
            a right-side row that an interval join assigns to two time buckets counts twice.
        counts: The query's observed metrics, such as failures per quality rule, summed over the run.
    """

    name: str
    batches: int = 0
    late_rows: int = 0
    counts: Counter[str] = field(default_factory=Counter)
    _last_batch_id: int = field(default=-1, repr=False)

    def include(self, progress: dict[str, Any]) -> None:
        """Add a progress update to the totals, skipping duplicates and idle triggers."""
        if (
            progress["batchId"] <= self._last_batch_id
            or "addBatch" not in progress["durationMs"]
        ):
            return
        self._last_batch_id = progress["batchId"]
        self.batches += 1
        if late_count := sum(
            operator["numRowsDroppedByWatermark"]
            for operator in progress["stateOperators"]
        ):
            self.late_rows += late_count
            logger.warning(
                "%s dropped %d late rows in micro-batch %d.",
                self.name,
                late_count,
                progress["batchId"],
            )
        for metrics in progress.get("observedMetrics", {}).values():
            self.counts.update(metrics)
        logger.info("%s", self)


def get_recent_progress(query: StreamingQuery) -> list[dict[str, Any]]:
    """Return the query's recent progress updates. Avoids ``recentProgress``, which fetches each field separately."""
    return [json.loads(progress.json()) for progress in query._jsq.recentProgress()]


def await_queries(*queries: StreamingQuery) -> list[RunReport]:
    """Wait for all queries to terminate and return their reports. If one fails, stop the others and raise."""
    reports = [RunReport(query.name) for query in queries]
    try:
        running = list(zip(queries, reports))
        while running:
            query, report = running.pop(0)
            if not query.awaitTermination(_POLL_INTERVAL_SECONDS):
                running.append((query, report))
            for progress in get_recent_progress(query):
                report.include(progress)
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
    return reports


def await_query(query: StreamingQuery) -> RunReport:
    """Wait for a query to terminate and return its report."""
    return await_queries(query)[0]


def run_replay(query: StreamingQuery, replay_steps: Iterable[bool]) -> RunReport:
    """Process all available input after each replay step, then stop the query and return its report."""
    report = RunReport(query.name)
    try:
        for is_last in replay_steps:
            query.processAllAvailable()
            if is_last:
                query.stop()
            for progress in get_recent_progress(query):
                report.include(progress)
    finally:
        query.stop()
    return report
