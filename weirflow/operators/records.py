"""Apply a user-defined Python function to each record of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RecordFunction = Callable[[dict[str, Any]], Mapping[str, Any]]


def unchanged(record: dict[str, Any]) -> dict[str, Any]:
    """Return the record unchanged. This is the default record function."""
    return record


def transform_records(
    df: DataFrame,
    function: RecordFunction = unchanged,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Apply ``function`` to each row, passed as a dict, and return the resulting records.

    ``schema`` describes the returned records and defaults to the input schema. Rows are transferred as Arrow
    batches, because pandas would convert a 64-bit integer column with nulls to floats. Prefer column
    expressions where possible, as they are much faster.
    """
    output_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema or df.schema
    )
    arrow_schema = to_arrow_schema(output_schema)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [function(record) for record in _iter_records(batch)], arrow_schema
            )

    return df.mapInArrow(transform, output_schema)


def _iter_records(batch: pa.RecordBatch) -> Iterator[dict[str, Any]]:
    names = batch.schema.names
    return (
        dict(zip(names, values)) for values in zip(*map(_column_to_list, batch.columns))
    )


def _column_to_list(column: pa.Array) -> list[Any]:
    # Convert timestamps through pandas, because to_pylist repeats the time zone lookup for every value.
    if pa.types.is_timestamp(column.type):
        return column.to_pandas(timestamp_as_object=True).tolist()
    return column.to_pylist()
