"""Temporary working folders on shared cluster storage, under ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weirflow.sources.filesystem import SharedPath
from weirflow.sources.tables import Table

_scoped_folders: ContextVar[list[SharedPath] | None] = ContextVar(
    "scoped_folders", default=None
)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="weirflow-"))
    return sc.getCheckpointDir()


def create_working_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder that is deleted when the enclosing ``working_scope`` or the application exits."""
    folder = SharedPath(spark, _get_shared_root(spark)).child(
        f"weirflow-{label}-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    scope = _scoped_folders.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder.location


def create_working_table(
    spark: SparkSession, label: str, schema: StructType | None = None
) -> Table:
    """Return a table in a new working folder, without writing any data."""
    return Table(spark, create_working_folder(spark, label), schema)


def resolve_output_table(
    spark: SparkSession, location: str | None, schema: StructType | None = None
) -> Table:
    """Return the table at ``location``, or a temporary working table if no location is given."""
    return Table(spark, location or create_working_folder(spark, "output"), schema)


@contextmanager
def working_scope() -> Iterator[None]:
    """Delete the working folders created inside the block on exit, so that a long-running stream does not leak them."""
    created_folders: list[SharedPath] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Write ``rows`` to a working table and read it back.

    The result survives executor loss, is cheap to read repeatedly with column pruning,
    and has a known size, which lets ``lookup`` decide whether to broadcast it.
    """
    spark = rows.sparkSession
    folder = create_working_folder(spark, label)
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
