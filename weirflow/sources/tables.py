"""Parquet tables, addressed by path or by catalog name, read as snapshots or as streams."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirflow.session import overriding
from weirflow.sources.filesystem import SharedPath

# Spark does not create file splits smaller than this, so a smaller table leaves cores idle.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 128 << 10
_MIN_ROWS_PER_TASK = 2000


@dataclass(frozen=True)
class Table:
    """A table at ``location``, which is a path if it contains a slash and a catalog table name otherwise.

    If ``schema`` is set, only those columns are read and schema inference is skipped.
    """

    spark: SparkSession
    location: str
    schema: StructType | None = None

    @classmethod
    def within(
        cls,
        spark: SparkSession,
        namespace: str,
        name: str,
        schema: StructType | None = None,
    ) -> Table:
        """Return the table ``name`` in ``namespace``, which is a folder or a catalog schema."""
        separator = "/" if "/" in namespace else "."
        return cls(spark, f"{namespace.rstrip('/')}{separator}{name}", schema)

    @property
    def is_path(self) -> bool:
        """Whether the location is a path rather than a catalog name."""
        return "/" in self.location

    def folder(self) -> SharedPath:
        """Return the table's storage path. A catalog table must already exist."""
        if self.is_path:
            return SharedPath(self.spark, self.location)
        description = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": self.location}
        ).first()
        return SharedPath(self.spark, json.loads(description[0])["location"])

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return (
            self.folder().has_data()
            if self.is_path
            else self.spark.catalog.tableExists(self.location)
        )

    def read(self, with_partitions: bool = False) -> DataFrame:
        """Read the table's current snapshot. ``with_partitions`` includes partition columns that ``schema`` omits."""
        if self.is_path:
            reader = (
                self.spark.read
                if self.schema is None
                else self.spark.read.schema(self.schema)
            )
            df = reader.parquet(self.location)
        else:
            self.spark.catalog.refreshTable(self.location)
            df = self.spark.read.table(self.location)
        return df if with_partitions else self._declared_columns(df)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has a ``schema`` but does not exist yet."""
        return (
            self.read()
            if self.schema is None or self.exists()
            else create_empty_df(self.spark, self.schema)
        )

    def stream(self, max_batch_bytes: int | None = None) -> DataFrame:
        """Stream existing and newly appended rows in micro-batches of about ``max_batch_bytes``."""
        reader = self.spark.readStream
        if max_batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        if not self.is_path:
            return self._declared_columns(reader.table(self.location))
        location = self.location
        if self.folder().is_file():
            # A file stream requires a folder or a glob pattern, so use a glob that matches only this file.
            folder, name = location.rsplit("/", 1)
            location = f"{folder}/{{{name}}}"
        return self._declared_columns(
            reader.schema(self.schema or self.read().schema).parquet(location)
        )

    def replace(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Overwrite the entire table with ``df`` and read it back."""
        writer = df.write.mode("overwrite")
        self._save(writer.partitionBy(partition_by) if partition_by else writer)
        return self.with_schema(df.schema).read()

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table, creating the table if it does not exist."""
        self._save(df.write.mode("append"))

    def replace_partitions(self, df: DataFrame, *partition_columns: str) -> None:
        """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
        if self.is_path or not self.exists():
            self._save(
                df.write.mode("overwrite").partitionBy(*partition_columns),
                overwrite_mode="dynamic",
            )
            return
        with overriding(
            df.sparkSession, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        ):
            df.select(
                *map(quoted, self.spark.table(self.location).columns)
            ).write.insertInto(self.location, True)

    def with_schema(self, schema: StructType | str) -> Table:
        """Return this table with the given read ``schema``, which may be a DDL string."""
        return Table(
            self.spark,
            self.location,
            StructType.fromDDL(schema) if isinstance(schema, str) else schema,
        )

    def with_column(self, name: str, data_type: str) -> Table:
        """Return this table with a column added to its ``schema``, unless it has no schema or already has the column."""
        if self.schema is None or name in self.schema.names:
            return self
        return self.with_schema(StructType([*self.schema]).add(name, data_type))

    def _save(self, writer: DataFrameWriter, overwrite_mode: str = "static") -> None:
        if self.is_path:
            writer.option("partitionOverwriteMode", overwrite_mode).parquet(
                self.location
            )
        else:
            writer.format("parquet").saveAsTable(self.location)

    def _declared_columns(self, df: DataFrame) -> DataFrame:
        return df if self.schema is None else df.select(*map(quoted, self.schema.names))


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats its dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_small_scan(
    df: DataFrame, partition_key: str, snapshot_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan too small to use all cores before expensive per-row work. Larger scans are unchanged.

    ``partition_key`` should have high cardinality. A stream has no size estimate, so pass the data that it is about
    to read as ``snapshot_df``.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df if snapshot_df is None else snapshot_df)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if num_partitions < 2 or size_bytes >= num_cores * _MIN_SPLIT_BYTES:
        return df
    return df.repartition(num_partitions, partition_key)


def repartition_evenly(df: DataFrame, partition_key: str, row_count: int) -> DataFrame:
    """Repartition a scan of any size into full task waves, for per-row work that costs far more than a shuffle.

    ``partition_key`` should have high cardinality. A scan with many splits can still be skewed: a Parquet row group
    is read entirely by one split, leaving the other splits it spans empty.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    num_partitions = min(
        math.ceil(num_splits / num_cores) * num_cores, row_count // _MIN_ROWS_PER_TASK
    )
    return (
        df.repartition(num_partitions, partition_key)
        if num_partitions >= max(num_splits, 2)
        else df
    )
