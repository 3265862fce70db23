"""Test data builders and assertion helpers."""

from __future__ import annotations

import bisect
import json
import math
import struct
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirflow.sources.inputs import INPUT_SCHEMAS
from weirflow.sources.tables import Table

START = datetime(2024, 1, 10, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or the name of an input table."""
    spark_schema = StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


class StreamingSource:
    """A source table that tests append to between runs of a streaming job."""

    def __init__(self, spark: SparkSession, path: Path, schema: str) -> None:
        path.mkdir()
        self._schema = schema
        self.table = Table(spark, str(path), create_df(spark, schema, []).schema)

    def add(self, *rows: Sequence[Any]) -> None:
        """Append ``rows`` as one file."""
        self.table.append(create_df(self.table.spark, self._schema, rows).coalesce(1))


def make_data_frame(
    lsn: int, payload: bytes, wal_start: int = 0, clock: int = 0
) -> bytes:
    """Build an XLogData replication frame containing ``payload``."""
    return b"w" + struct.pack(">qqq", wal_start, lsn, clock) + payload


def make_keepalive_frame(lsn: int, clock: int = 0, reply: int = 0) -> bytes:
    """Build a keepalive replication frame."""
    return b"k" + struct.pack(">qqB", lsn, clock, reply)


def make_change_payload(
    action: str,
    new: dict | None = None,
    old: dict | None = None,
    table: str = "orders",
    pk: Sequence[str] = ("id",),
) -> bytes:
    """Build a JSON CDC payload for a table in the ``public`` schema."""
    pg_types = {bool: "boolean", int: "bigint", float: "numeric"}

    def to_columns(row: dict) -> list[dict]:
        return [
            {"name": name, "type": pg_types.get(type(value), "text"), "value": value}
            for name, value in row.items()
        ]

    column_lists = {
        "columns": to_columns(new or {}),
        "identity": to_columns(old or {}),
        "pk": [{"name": name} for name in pk],
    }
    return json.dumps(
        {"action": action, "schema": "public", "table": table, **column_lists},
        ensure_ascii=False,
    ).encode()


def create_events_df(spark: SparkSession, *events: tuple[int, bytes]) -> DataFrame:
    """Create a single-slot events DataFrame from ``(lsn, payload)`` pairs, with ``seq`` starting at 1."""
    schema = "slot string, seq bigint, arrival_ts timestamp, lsn bigint, payload binary"
    return create_df(
        spark,
        schema,
        [("a", seq, START, *event) for seq, event in enumerate(events, 1)],
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection in UTC and register a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first.

    Float columns are compared last because rounding can differ between engines.
    """
    table = result if isinstance(result, pa.Table) else result.toArrow()
    column_order = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.field(index).type),
    )

    def sort_key(value: Any) -> tuple:
        return (0,) if value is None else (2,) if _is_nan(value) else (1, value)

    return sorted(
        zip(*(column.to_pylist() for column in table.columns)),
        key=lambda row: [sort_key(row[i]) for i in column_order],
    )


def fetch_sql_rows(connection: duckdb.DuckDBPyConnection, query: str) -> list[tuple]:
    """Run a DuckDB query and return its rows in ``collect_sorted_rows`` order."""
    return collect_sorted_rows(connection.sql(query).to_arrow_table())


def _is_nan(value: Any) -> bool:
    return isinstance(value, float) and math.isnan(value)


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7) or (
            _is_nan(left) and _is_nan(right)
        )
    return left == right


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    """Assert that ``df`` is non-empty and has the same columns and rows as the DuckDB query result."""
    expected = connection.sql(query).to_arrow_table()
    assert df.columns == expected.column_names
    actual = collect_sorted_rows(df)
    assert len(actual) == expected.num_rows > 0
    for actual_row, expected_row in zip(actual, collect_sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_tail_summary(summary: Sequence[int], values: Sequence[int]) -> None:
    """Assert that p50, p95 and p99 are observed values within the rank tolerance and that the maximum is exact."""
    values = sorted(values)
    assert summary[-1] == values[-1]
    for estimate, quantile in zip(summary, (0.5, 0.95, 0.99)):
        min_rank = bisect.bisect_left(values, estimate) + 1
        max_rank = bisect.bisect_right(values, estimate)
        tolerance = len(values) / 1000 + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of all queries executed in the block, including writes and micro-batches."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        count = status_store.executionsCount()
        return (
            status_store.executionsList(count - 1, 1).head().executionId()
            if count
            else -1
        )

    plans: list[str] = []
    first_execution_id = get_last_execution_id() + 1
    yield plans
    executions = map(
        status_store.execution, range(first_execution_id, get_last_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def assert_plans_scale(plans: Sequence[str]) -> None:
    """Assert that ``plans`` is non-empty and has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    assert plans
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert not [plan for plan in plans if node in plan]
