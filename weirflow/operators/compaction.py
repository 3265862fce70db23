"""Tables with cheap small-batch appends, and a separate job that compacts the batches into a few large files.

The table itself is plain partitioned Parquet, which any reader sees as of the last compaction. Pending batches are
stored in its hidden ``_incoming`` directory. One writer and one compaction may run concurrently.

Spark replaces partitions one at a time, so a job that fails mid-swap could lose one. Compaction therefore stages the
new partitions first. Once staged, they are read instead of the old ones, and the next compaction completes any
interrupted swap.

A run deletes only the batches and staged data that it wrote itself. Those from other runs are never read again
once compacted, and are reported as ``leftovers`` for the table owner to delete.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirflow.functions.times import utc_date
from weirflow.session import overriding
from weirflow.sources.filesystem import SharedPath
from weirflow.sources.micro_batches import (
    CHECKPOINT,
    MICRO_BATCH,
    BatchId,
    append_batch,
)
from weirflow.sources.tables import Table, create_empty_df

logger = logging.getLogger(__name__)

DEFAULT_FILE_BYTES = 128 << 20

_INCOMING = "_incoming"
_COMPACTIONS = "_compactions"
_WRITTEN = "_SUCCESS"
_STAGED = "staged"
_SWAPPED = "swapped"
_written_by_this_run: dict[str, set[BatchId]] = defaultdict(set)


@dataclass(frozen=True)
class CompactionReport:
    """Active file and row counts before and after a compaction, and obsolete directories that are no longer read."""

    files_before: int
    rows_before: int
    files_after: int
    rows_after: int
    leftovers: Sequence[str]


@dataclass(frozen=True)
class BatchedTable:
    """A ``table`` partitioned by ``column``, together with its batches pending compaction."""

    table: Table
    column: str

    def exists(self) -> bool:
        """Return whether the table or its incoming batch directory exists."""
        return self.table.exists() or (
            self.table.is_path and self._folder(_INCOMING).exists()
        )

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append ``df`` as ``batch``, defaulting to the next batch ID. ``df`` must include the partition column."""
        if not self.exists() and not self.table.is_path:
            self.table.replace_partitions(df.limit(0), self.column)
        if batch is None:
            known_batches = self._listed(_INCOMING, _WRITTEN) + self._listed(
                _COMPACTIONS, _STAGED
            )
            last_batch = max(known_batches, default=BatchId(0, -1))
            batch = BatchId(last_batch.checkpoint, last_batch.number + 1)
        incoming_path = self._folder(_INCOMING).location
        append_batch(Table(df.sparkSession, incoming_path), df, batch)
        _written_by_this_run[incoming_path].add(batch)
        self._remove_own_compacted_batches()

    def read_compacted(self, schema: StructType | None = None) -> DataFrame:
        """Read the table as of the last compaction. ``schema`` is needed only before the first compaction."""
        compacted_df = (
            self.table.read(with_partitions=True) if self.table.exists() else None
        )
        for compaction in self._unswapped():
            staged_df = self._staged_rows(compaction).read()
            compacted_df = (
                staged_df
                if compacted_df is None
                else staged_df.unionByName(
                    compacted_df.filter(~self._partitions_of(staged_df))
                )
            )
        if compacted_df is None:
            return (
                self.table.read_or_empty()
                if schema is None
                else create_empty_df(self.table.spark, schema)
            )
        return compacted_df

    def read_waiting(
        self, batches: Sequence[BatchId] | None = None
    ) -> DataFrame | None:
        """Read uncompacted rows with their ``micro_batch`` column, or return ``None`` if no batches are pending."""
        batches = self._waiting() if batches is None else batches
        if not batches:
            return None
        incoming_path = self._folder(_INCOMING).location
        reader = self.table.spark.read.option("basePath", incoming_path)
        if self.table.schema is not None:
            reader = reader.schema(self.table.schema)
        return reader.parquet(
            *(f"{incoming_path}/{batch.partition}" for batch in batches)
        ).drop(CHECKPOINT)

    def compact(
        self, merge_fn: Callable[[DataFrame, DataFrame], DataFrame], file_bytes: int
    ) -> CompactionReport:
        """Overwrite the partitions that have pending rows with ``merge_fn(existing_df, pending_df)``."""
        if not self.exists():
            return CompactionReport(0, 0, 0, 0, [])
        size_before = self._size()
        with overriding(
            self.table.spark,
            {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(file_bytes)},
        ):
            for compaction in self._unswapped():
                self._swap(compaction)
            for _, checkpoint_batches in groupby(
                self._waiting(), attrgetter("checkpoint")
            ):
                batches = list(checkpoint_batches)
                pending_df = self.read_waiting(batches)
                existing_df = self.read_compacted(
                    pending_df.drop(MICRO_BATCH).schema
                ).filter(self._partitions_of(pending_df))
                staging_table = self._staged_rows(batches[-1])
                staging_table.replace(merge_fn(existing_df, pending_df))
                self._mark(batches[-1], _STAGED)
                self._swap(batches[-1])
                staging_table.folder().remove()
        self._remove_own_compacted_batches()
        report = CompactionReport(*size_before, *self._size(), self._leftovers())
        logger.info("Compacted %s: %s", self.table.location, report)
        return report

    @cached_property
    def _root(self) -> SharedPath:
        return self.table.folder()

    def _folder(self, name: str) -> SharedPath:
        return self._root.child(name)

    def _listed(self, folder: str, marker: str) -> list[BatchId]:
        paths = (
            self._folder(f"{folder}/{CHECKPOINT}=*/{MICRO_BATCH}=*/{marker}").matches()
            if self.exists()
            else []
        )
        return sorted(
            BatchId(
                *(int(segment.partition("=")[2]) for segment in path.split("/")[-3:-1])
            )
            for path in paths
        )

    def _not_compacted(self, batches: Sequence[BatchId]) -> list[BatchId]:
        """Filter out compacted batches. A compaction's ID is that of the last batch it includes from a checkpoint."""
        last_compacted = dict(self._listed(_COMPACTIONS, _STAGED))
        return [
            batch
            for batch in batches
            if batch.number > last_compacted.get(batch.checkpoint, -1)
        ]

    def _waiting(self) -> list[BatchId]:
        return self._not_compacted(self._listed(_INCOMING, _WRITTEN))

    def _unswapped(self) -> list[BatchId]:
        return sorted(
            {*self._listed(_COMPACTIONS, _STAGED)}
            - {*self._listed(_COMPACTIONS, _SWAPPED)}
        )

    def _staged_rows(self, compaction: BatchId) -> Table:
        folder = self._folder(f"{_COMPACTIONS}/{compaction.partition}/rows")
        return Table(self.table.spark, folder.location, self.table.schema)

    def _mark(self, compaction: BatchId, marker: str) -> None:
        self._folder(f"{_COMPACTIONS}/{compaction.partition}/{marker}").make_folder()

    def _swap(self, compaction: BatchId) -> None:
        self.table.replace_partitions(
            self._staged_rows(compaction).read().hint("rebalance", self.column),
            self.column,
        )
        self._mark(compaction, _SWAPPED)

    def _partitions_of(self, df: DataFrame) -> Column:
        partition_key = F.coalesce(F.col(self.column).cast("string"), F.lit(""))
        return partition_key.isin(
            [value for (value,) in df.select(partition_key).distinct().collect()]
        )

    def _remove_own_compacted_batches(self) -> None:
        own_batches = _written_by_this_run[self._folder(_INCOMING).location]
        written_batches = sorted(own_batches)
        for batch in {*written_batches} - {*self._not_compacted(written_batches)}:
            self._folder(f"{_INCOMING}/{batch.partition}").remove()
            own_batches.discard(batch)

    def _leftovers(self) -> list[str]:
        batches = sorted({*self._listed(_INCOMING, _WRITTEN)} - {*self._waiting()})
        staging_paths = [
            self._staged_rows(compaction).location
            for compaction in self._listed(_COMPACTIONS, "rows")
        ]
        return [
            f"{self._folder(_INCOMING).location}/{batch.partition}" for batch in batches
        ] + staging_paths

    def _size(self) -> tuple[int, int]:
        pending_df = self.read_waiting()
        dfs = [
            self.read_compacted(StructType()),
            *([] if pending_df is None else [pending_df]),
        ]
        return sum(len(df.inputFiles()) for df in dfs), sum(df.count() for df in dfs)


@dataclass(frozen=True)
class DailyTable:
    """An append-only streaming sink, compacted into a few files per UTC date of ``time_column``.

    Late-arriving rows go to the partition for their event date. Rows with a null timestamp go to the null partition.
    """

    table: Table
    time_column: str
    date_column: str = "event_date"

    def append(self, df: DataFrame, batch: BatchId) -> None:
        """Append a micro-batch. This is idempotent, even after the batch has been compacted."""
        self._batched.append(
            df.withColumn(self.date_column, utc_date(self.time_column)), batch
        )

    def read(self) -> DataFrame:
        """Read all compacted and pending rows, including the date column."""
        pending_df = self._batched.read_waiting()
        if pending_df is None:
            return self._batched.read_compacted()
        return _append_pending(
            self._batched.read_compacted(pending_df.drop(MICRO_BATCH).schema),
            pending_df,
        )

    def compact(self, file_bytes: int = DEFAULT_FILE_BYTES) -> CompactionReport:
        """Rewrite only the date partitions that have new rows, into files of up to about ``file_bytes``."""
        return self._batched.compact(_append_pending, file_bytes)

    @property
    def _batched(self) -> BatchedTable:
        return BatchedTable(
            self.table.with_column(self.date_column, "date"), self.date_column
        )


def _append_pending(stored: DataFrame, waiting: DataFrame) -> DataFrame:
    return waiting.drop(MICRO_BATCH).unionByName(stored)
