"""Upsert rows by key into a DataFrame or a stored Parquet table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.operators.compaction import (
    DEFAULT_FILE_BYTES,
    BatchedTable,
    CompactionReport,
)
from weirflow.operators.dedup import latest_by_key
from weirflow.operators.lookup import fits_broadcast
from weirflow.session import overriding
from weirflow.sources.micro_batches import MICRO_BATCH
from weirflow.sources.tables import Table, quoted

# An unpartitioned table gets one synthetic partition, which can be overwritten without affecting pending batches.
_UNPARTITIONED_COLUMN = "table_part"


class DuplicateKeyError(ValueError):
    """The source of an upsert contains a duplicate key, so the result would be nondeterministic."""


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` if two rows have the same ``keys``."""
    duplicate = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_copies"))
        .filter("_copies > 1")
        .drop("_copies")
        .first()
    )
    if duplicate is not None:
        raise DuplicateKeyError(f"The source repeats the key {duplicate.asDict()}.")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` with matching rows updated from ``source`` and new keys inserted.

    Both inputs must have one row per key. ``merge_action`` indicates whether a row was inserted, updated or kept.
    """
    combined = target.withColumn("_is_source", F.lit(False)).unionByName(
        source.withColumn("_is_source", F.lit(True))
    )
    action = (
        F.when(F.col("_sides") > 1, "updated")
        .when(F.col("_is_source"), "inserted")
        .otherwise("kept")
    )
    return latest_by_key(combined, keys, ["_is_source"], "_sides").select(
        *target.columns, action.alias("merge_action")
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table with one row per key: the greatest by ``order_by``, with ties going to the latest merge.

    A merge only writes its batch, so its cost does not depend on the table size, and it is idempotent.
    ``read`` applies pending batches at query time, and ``compact``, run as a separate job, persists the result.
    If ``partition_by`` is a key column such as a date, compaction skips unchanged partitions.
    """

    table: Table
    keys: Sequence[str]
    order_by: Sequence[str] = ()
    partition_by: str = _UNPARTITIONED_COLUMN

    def read(self) -> DataFrame:
        """Return the current rows. If the pending batches can be broadcast, unchanged rows are not shuffled."""
        df = self._batched.read_compacted()
        pending = self._batched.read_waiting()
        if pending is not None and fits_broadcast(pending):
            changed_keys = F.broadcast(
                pending.select(F.struct(*self.keys).alias("_changed"))
            )
            is_changed = reduce(
                and_,
                (F.col(key).eqNullSafe(F.col("_changed")[key]) for key in self.keys),
            )
            merged = self._resolved(
                df.join(changed_keys, is_changed, "left_semi"), pending
            )
            df = df.join(changed_keys, is_changed, "left_anti").unionByName(merged)
        elif pending is not None:
            df = self._resolved(df, pending)
        schema = self.table.schema
        return (
            df.drop(_UNPARTITIONED_COLUMN)
            if schema is None
            else df.select(*map(quoted, schema.names))
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        self.table.replace(self._laid_out(df), self.partition_by)

    def upsert(self, source: DataFrame) -> None:
        """Update matching rows, insert new keys and keep the rest. A source with duplicate keys is rejected."""
        require_unique(source, self.keys)
        self.merge(source)

    def merge(self, source: DataFrame) -> None:
        """Merge a source with one row per key, creating the table if needed. An empty source is a no-op."""
        # Without this setting, even a small cached batch would be written as one file per shuffle partition.
        with overriding(
            source.sparkSession,
            {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
        ):
            source = source.persist()
        try:
            if not source.count():
                return
            if self._batched.exists():
                self._batched.append(self._placed(source))
            else:
                self.table.replace_partitions(self._laid_out(source), self.partition_by)
        finally:
            source.unpersist()

    def compact(
        self,
        file_bytes: int = DEFAULT_FILE_BYTES,
        keep: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> CompactionReport:
        """Rewrite the table with the pending batches applied, for faster reads and for plain Parquet readers.

        ``keep`` may filter out expired rows, as long as it leaves at least one row in each partition.
        """
        return self._batched.compact(
            lambda compacted, pending: keep(self._resolved(compacted, pending)),
            file_bytes,
        )

    @property
    def _batched(self) -> BatchedTable:
        return BatchedTable(
            self.table.with_column(self.partition_by, "integer"), self.partition_by
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(_UNPARTITIONED_COLUMN, F.lit(0))
            if self.partition_by == _UNPARTITIONED_COLUMN
            else df
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return (
            self._placed(df)
            if self.partition_by == _UNPARTITIONED_COLUMN
            else df.hint("rebalance", self.partition_by)
        )

    def _resolved(self, compacted: DataFrame, pending: DataFrame) -> DataFrame:
        versions = compacted.unionByName(pending, allowMissingColumns=True)
        return latest_by_key(versions, self.keys, [*self.order_by, MICRO_BATCH]).drop(
            MICRO_BATCH
        )
