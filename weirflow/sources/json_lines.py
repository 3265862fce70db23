"""Incremental ingestion, schema inference and schema persistence for JSON Lines files.

A *line* is a row with the string column ``body``. Lines that are not JSON objects produce no record.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirflow.functions.json_values import (
    as_boolean,
    as_identifier,
    as_integer,
    json_type,
    with_json_object,
)
from weirflow.sources.tables import Table, quoted
from weirflow.workspace import materialize

VARIANT_MAP_TYPE = "map<string,variant>"

# JSON types compatible with each inferable column type, narrowest first. String columns accept any JSON type.
_COMPATIBLE_JSON_TYPES = {
    "bigint": ("integer",),
    "double": ("integer", "number"),
    "boolean": ("boolean",),
    "struct": ("object",),
    "array": ("array",),
}
_CONVERTERS: dict[str, Callable[[Column], Column]] = {
    "bigint": as_integer,
    "double": lambda value: F.when(
        json_type(value).isin(*_COMPATIBLE_JSON_TYPES["double"]),
        value.try_cast("double"),
    ),
    "boolean": as_boolean,
    "string": lambda value: value.cast("string"),
    "identifier": as_identifier,
}


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the lines of all files currently under ``input_dir``."""
    return spark.read.text(input_dir, lineSep="\n", recursiveFileLookup=True).toDF(
        "body"
    )


def stream_lines(
    spark: SparkSession, input_dir: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream lines from files as they land in ``input_dir``. The query's checkpoint tracks processed files."""
    reader = spark.readStream
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.text(input_dir, lineSep="\n", recursiveFileLookup=True).toDF("body")


def explode_field_types(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per top-level JSON field, adding ``field_name`` and ``json_type``."""
    parsed = with_json_object(lines, "_members", F.col("body"), VARIANT_MAP_TYPE)
    fields = parsed.select(
        *lines.columns, F.explode("_members").alias("field_name", "_value")
    )
    return fields.withColumn("json_type", json_type(F.col("_value"))).drop("_value")


def is_compatible_type(value_type: Column, column_type: Column) -> Column:
    """Return whether a non-null JSON value of ``value_type`` is compatible with the inferred ``column_type``."""
    is_compatible = column_type == "string"
    for type_name, json_types in _COMPATIBLE_JSON_TYPES.items():
        is_compatible |= (column_type == type_name) & value_type.isin(*json_types)
    return is_compatible


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type compatible with all values of each field, and count its occurrences and nulls."""
    type_counts = explode_field_types(lines).groupBy("field_name", "json_type").count()
    is_null = F.col("json_type") == "null"
    candidate_types = [
        F.when(
            F.bool_and(F.when(~is_null, F.col("json_type").isin(*json_types))),
            type_name,
        )
        for type_name, json_types in _COMPATIBLE_JSON_TYPES.items()
    ]
    return type_counts.groupBy("field_name").agg(
        F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
        F.sum("count").alias("present_count"),
        F.sum(F.when(is_null, F.col("count")).otherwise(0)).alias("null_count"),
    )


def load_or_infer_schema(lines: DataFrame, schema_table: Table) -> DataFrame:
    """Load the schema from ``schema_table``, or infer it from ``lines`` and save it. An empty schema is not saved."""
    if schema_table.exists():
        return schema_table.read()
    inferred_schema = materialize(infer_schema(lines), "schema")
    return (
        inferred_schema
        if inferred_schema.isEmpty()
        else schema_table.replace(inferred_schema)
    )


def infer_narrowest_type(json_types: Collection[str]) -> str:
    """Return the narrowest column type compatible with all the given JSON types."""
    return next(
        (
            name
            for name, allowed in _COMPATIBLE_JSON_TYPES.items()
            if {*json_types} <= {*allowed}
        ),
        "string",
    )


def cast_json_value(value: Column, column_type: str) -> Column:
    """Cast a JSON value to a scalar column type, returning null if it is incompatible."""
    return _CONVERTERS[column_type](value)


def with_json_fields(lines: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Add ``is_object`` and a typed column for each field in ``field_types``, keeping every line."""
    schema_ddl = (
        "struct<" + ",".join(f"{quoted(name)}:variant" for name in field_types) + ">"
    )
    parsed = with_json_object(lines, "_members", F.col("body"), schema_ddl)
    fields = F.col("_members")
    typed_columns = (
        cast_json_value(fields[name], column_type).alias(name)
        for name, column_type in field_types.items()
    )
    return parsed.select(
        *lines.columns, fields.isNotNull().alias("is_object"), *typed_columns
    )
