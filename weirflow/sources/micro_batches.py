"""Tables partitioned by micro-batch for idempotent writes: a retry overwrites the previous attempt."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.sources.tables import Table, create_empty_df

CHECKPOINT = "checkpoint"
MICRO_BATCH = "micro_batch"


class BatchId(NamedTuple):
    """Identifies a micro-batch by its ``checkpoint`` creation time, in microseconds, and zero-based batch ``number``.

    Batch numbers restart at 0 for every checkpoint, so both are needed to distinguish a retry from a new micro-batch.
    """

    checkpoint: int
    number: int

    @property
    def previous(self) -> BatchId:
        """The ID of the previous micro-batch."""
        return BatchId(self.checkpoint, self.number - 1)

    @property
    def partition(self) -> str:
        """The partition path of this micro-batch, relative to the table root."""
        return f"{CHECKPOINT}={self.checkpoint}/{MICRO_BATCH}={self.number}"


def append_batch(target: Table, rows: DataFrame, batch_id: BatchId) -> DataFrame:
    """Write a micro-batch to its own partition, overwriting any previous attempt, and read it back.

    A retried micro-batch writes new files, so a stream that reads the target may see duplicate rows.
    """
    if target.is_path:
        rows.write.mode("overwrite").parquet(f"{target.location}/{batch_id.partition}")
    else:
        partition_columns = {
            name: F.lit(value).cast("bigint")
            for name, value in zip((CHECKPOINT, MICRO_BATCH), batch_id)
        }
        target.replace_partitions(
            rows.withColumns(partition_columns), *partition_columns
        )
    return read_batch(Table(rows.sparkSession, target.location, rows.schema), batch_id)


def read_batch(table: Table, batch_id: BatchId) -> DataFrame:
    """Read a micro-batch written by ``append_batch``, or return an empty DataFrame if the batch number is negative.

    The table must have a schema.
    """
    if batch_id.number < 0:
        return create_empty_df(table.spark, table.schema)
    if table.is_path:
        return Table(
            table.spark, f"{table.location}/{batch_id.partition}", table.schema
        ).read()
    partition_filter = (F.col(CHECKPOINT) == batch_id.checkpoint) & (
        F.col(MICRO_BATCH) == batch_id.number
    )
    return (
        table.read(with_partitions=True)
        .filter(partition_filter)
        .drop(CHECKPOINT, MICRO_BATCH)
    )
