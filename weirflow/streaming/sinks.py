"""Idempotent streaming sinks. Spark may redeliver a micro-batch, but these sinks do not store it twice."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirflow.operators.dedup import latest_by_key
from weirflow.operators.merge import KeyedTable
from weirflow.session import overriding
from weirflow.sources.filesystem import SharedPath
from weirflow.sources.micro_batches import BatchId
from weirflow.sources.tables import Table
from weirflow.streaming.runner import StreamOptions, start_query
from weirflow.workspace import working_scope

BatchHandler = Callable[[DataFrame, BatchId], object]


def start_append_sink(
    stream_df: DataFrame, target: Table, name: str, options: StreamOptions
) -> StreamingQuery:
    """Append a stream to a table with exactly-once semantics. The table can itself be read as a stream."""
    return start_query(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode("append"),
        name,
        options,
        target,
    )


def start_foreach_batch_sink(
    stream_df: DataFrame,
    handler: BatchHandler,
    name: str,
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler(batch_df, batch_id)`` for each micro-batch. The handler must be idempotent.

    The handler runs with adaptive query execution, which Spark disables for stateful streams, and any
    working tables that it creates are deleted when it returns.
    """
    checkpoint_time = _get_or_init_checkpoint_time(
        stream_df.sparkSession, f"{options.checkpoint}/{name}"
    )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        with overriding(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ), working_scope():
            handler(batch_df, BatchId(checkpoint_time, batch_number))

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start_query(stream_df.sparkSession, writer, name, options)


def start_upsert_sink(
    stream_df: DataFrame, target: KeyedTable, name: str, options: StreamOptions
) -> StreamingQuery:
    """Upsert the latest row for each key according to ``target.order_by``, regardless of arrival order."""

    def upsert_batch(batch_df: DataFrame, _batch_id: BatchId) -> None:
        target.merge(latest_by_key(batch_df, target.keys, target.order_by))

    return start_foreach_batch_sink(stream_df, upsert_batch, name, options)


def start_aggregate_sink(
    aggregates_df: DataFrame, target: KeyedTable, name: str, options: StreamOptions
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregation by upserting the groups updated in each micro-batch."""
    return start_foreach_batch_sink(
        aggregates_df,
        lambda batch_df, _batch_id: target.merge(batch_df),
        name,
        options,
        "update",
    )


def _get_or_init_checkpoint_time(spark: SparkSession, checkpoint_path: str) -> int:
    """Return when a checkpoint was first used, in microseconds. The first call records the time in the checkpoint."""
    marker_folder = SharedPath(spark, checkpoint_path).child("begun_at")
    if not marker_folder.child("*").matches():
        marker_folder.child(str(time.time_ns() // 1000)).make_folder()
    return min(
        int(path.rpartition("/")[2]) for path in marker_folder.child("*").matches()
    )
