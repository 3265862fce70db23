"""Fan out a single CDC stream into one typed table per source table.

Column names and types come from the envelopes. A column is added to the schema when its name first
appears, and its type is fixed from then on. Values that cannot be cast losslessly to the column type
are preserved as strings in the ``_rescued`` map.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from weirflow.functions.evaluation import with_columns_evaluated_once
from weirflow.functions.times import read_time
from weirflow.operators.compaction import DEFAULT_FILE_BYTES, CompactionReport
from weirflow.operators.merge import KeyedTable
from weirflow.plans.cdc import replicas, rows
from weirflow.session import run_concurrently
from weirflow.sources.tables import Table, create_empty_df, quoted
from weirflow.streaming.runner import StreamOptions
from weirflow.streaming.sinks import start_foreach_batch_sink
from weirflow.workspace import materialize, create_working_folder, working_scope

# Maps database column types to Spark types. Unlisted types are stored as strings.
_SPARK_TYPES = {
    "smallint": "smallint",
    "integer": "int",
    "bigint": "bigint",
    "numeric": "decimal(38,12)",
    "real": "float",
    "double precision": "double",
    "boolean": "boolean",
    "date": "date",
    "timestamp with time zone": "timestamp",
    "timestamp without time zone": "timestamp_ntz",
}
_METADATA_COLUMNS = {
    "_slot": "string",
    "_row_key": "string",
    "_lsn": "bigint",
    "_seq": "bigint",
    "_is_deleted": "boolean",
    "_rescued": "map<string,string>",
}
_CATALOG_SCHEMA = "table_name string, column_name string, spark_type string"
_LISTING_SCHEMA = "table_name string, slot string, row_key string, lsn bigint, row_type string, row_json string"
_JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

ColumnTypes = Mapping[str, str]


def spark_type(declared_type: Column) -> Column:
    """Map a column type declared in an envelope to its Spark type."""
    type_map = F.map_from_arrays(
        F.lit(list(_SPARK_TYPES)), F.lit(list(_SPARK_TYPES.values()))
    )
    precision, scale = (
        F.regexp_extract(declared_type, r"^numeric\((\d+),(\d+)\)$", n).try_cast("int")
        for n in (1, 2)
    )
    decimal_type = F.when(
        precision.between(1, 38) & (scale <= precision),
        F.format_string("decimal(%d,%d)", precision, scale),
    )
    return F.coalesce(
        decimal_type,
        type_map[F.regexp_replace(declared_type, r"\([^)]*\)", "")],
        F.lit("string"),
    )


def _declared_cell(name: Column) -> Column:
    declared_type = rows.image_entry(name)["type"]
    return F.struct(
        name.alias("name"),
        declared_type.alias("type"),
        rows.image_text(name).alias("text"),
    )


def _cast_value(text: Column, column_type: str) -> Column:
    if column_type == "timestamp":
        return read_time(text)
    if decimal_match := re.fullmatch(r"decimal\(\d+,(\d+)\)", column_type):
        # A cast would silently lose the digits beyond the scale.
        return F.when(
            ~text.rlike(rf"\.\d{{{decimal_match[1]}}}\d*[1-9]|[eE]"),
            text.try_cast(column_type),
        )
    if column_type in ("float", "double"):
        # Casting an out-of-range number would overflow to infinity or underflow to zero.
        value = text.try_cast(column_type)
        return F.when(~(F.abs(value).isin(0.0, math.inf) & text.rlike("[1-9]")), value)
    return text.try_cast(column_type)


@dataclass(frozen=True)
class TypedReplicas:
    """Manages the typed replica tables in ``folder`` and their column catalog."""

    spark: SparkSession
    folder: str

    def follow(
        self,
        event_stream: DataFrame,
        options: StreamOptions,
        name: str = "typed_replicas",
    ) -> StreamingQuery:
        """Start a streaming query that applies each micro-batch of events to the replicas."""
        return start_foreach_batch_sink(
            event_stream, lambda events, _batch_id: self.apply(events), name, options
        )

    @working_scope()
    def apply(self, events: DataFrame) -> None:
        """Merge a batch of events into the affected tables. This operation is idempotent.

        Events are parsed once and staged in per-table partitions, so each merge reads only its own rows.
        """
        image = F.transform(rows.image_names(), _declared_cell)
        latest_mutations = replicas.get_latest_mutations(
            replicas.to_row_mutations(
                rows.extract_keyed_changes(events, with_types=True), "image", image
            )
        )
        staging_path = create_working_folder(self.spark, "by-table")
        hashed_mutations = latest_mutations.withColumn(
            "table_hash", F.xxhash64("table_name")
        )
        hashed_mutations.write.mode("append").partitionBy("table_hash").parquet(
            staging_path
        )
        staged_mutations = Table(
            events.sparkSession, staging_path, hashed_mutations.schema
        ).read()

        self._extend_catalog(staged_mutations)
        catalog = self.catalog()
        affected_tables = [
            name
            for (name,) in staged_mutations.select("table_name").distinct().collect()
        ]
        run_concurrently(
            self.spark,
            [
                partial(self._merge, staged_mutations, name, catalog.get(name, {}))
                for name in affected_tables
            ],
        )

    def compact(
        self, file_bytes: int = DEFAULT_FILE_BYTES
    ) -> dict[str, CompactionReport]:
        """Compact each table's merged batches and return a report per table."""
        return {
            name: self._table(name, columns).compact(file_bytes)
            for name, columns in self.catalog().items()
        }

    def catalog(self) -> dict[str, ColumnTypes]:
        """Return the column names and Spark types of each source table."""
        tables: dict[str, dict[str, str]] = defaultdict(dict)
        for table_name, column_name, column_type in sorted(
            self._catalog.read_or_empty().collect()
        ):
            tables[table_name][column_name] = column_type
        return dict(tables)

    def read_all(self) -> dict[str, DataFrame]:
        """Return each table's non-deleted rows, including ``_slot``, ``_row_key``, ``_lsn`` and ``_rescued``."""
        return {
            name: self._table(name, columns)
            .read()
            .filter(~F.col("_is_deleted"))
            .drop("_seq", "_is_deleted")
            for name, columns in self.catalog().items()
        }

    def listing(self) -> DataFrame:
        """Union all tables. Their schemas differ, so each row is serialized as JSON with its schema in ``row_type``."""
        all_rows = create_empty_df(self.spark, StructType.fromDDL(_LISTING_SCHEMA))
        id_columns = ("_slot", "_row_key", "_lsn")
        for name, df in self.read_all().items():
            row_schema = df.drop(*id_columns).schema
            row_json = F.to_json(
                F.struct(*map(quoted, row_schema.names)), _JSON_TIMESTAMP_OPTIONS
            )
            all_rows = all_rows.union(
                df.select(
                    F.lit(name), *id_columns, F.lit(row_schema.simpleString()), row_json
                )
            )
        return all_rows

    @property
    def _catalog(self) -> Table:
        return Table(
            self.spark, f"{self.folder}/catalog", StructType.fromDDL(_CATALOG_SCHEMA)
        )

    def _table(self, table_name: str, columns: ColumnTypes) -> KeyedTable:
        # Source table names may contain any character or differ only by case, so they are unsafe as directory names.
        slug = re.sub(r"[^a-z0-9]+", "_", table_name.lower()).strip("_")[:64]
        location = f"{self.folder}/tables/{slug}-{hashlib.sha256(table_name.encode()).hexdigest()[:16]}"
        schema_ddl = ", ".join(
            f"{quoted(name)} {column_type}"
            for name, column_type in {**_METADATA_COLUMNS, **columns}.items()
        )
        table = Table(self.spark, location, StructType.fromDDL(schema_ddl))
        return KeyedTable(table, ["_slot", "_row_key"], ["_lsn", "_seq"])

    def _extend_catalog(self, mutations: DataFrame) -> None:
        """Add new columns to the catalog, using the most frequent casing and type for each."""
        lowercase_name = F.lower("column_name").alias("folded_name")
        column_counts = (
            mutations.select("table_name", F.inline("image"))
            .groupBy("table_name", "name", "type")
            .count()
        )
        candidates = column_counts.select(
            "table_name",
            F.col("name").alias("column_name"),
            spark_type(F.col("type")).alias("spark_type"),
            "count",
        )
        top_candidates = candidates.groupBy("table_name", lowercase_name).agg(
            F.max(F.struct("count", "column_name", "spark_type")).alias("best")
        )
        existing_columns = self._catalog.read_or_empty().select(
            "table_name", lowercase_name
        )
        new_columns = top_candidates.join(
            existing_columns, existing_columns.columns, "left_anti"
        ).filter(~F.col("folded_name").isin(*_METADATA_COLUMNS, ""))
        new_entries = materialize(
            new_columns.select("table_name", "best.column_name", "best.spark_type"),
            "new-columns",
        )
        if not new_entries.isEmpty():
            self._catalog.append(new_entries)

    def _merge(
        self, mutations: DataFrame, table_name: str, columns: ColumnTypes
    ) -> None:
        partition = mutations.filter(
            F.col("table_hash") == F.xxhash64(F.lit(table_name))
        )
        typed_rows = _to_typed_rows(
            partition.filter(F.col("table_name") == table_name), columns
        )
        self._table(table_name, columns).merge(typed_rows)


def _to_typed_rows(mutations: DataFrame, columns: ColumnTypes) -> DataFrame:
    raw_values = F.col("_texts")
    typed_values = {
        name: _cast_value(raw_values[name], column_type)
        for name, column_type in columns.items()
    }
    parsed_names = F.array(
        *(F.when(value.isNotNull(), name) for name, value in typed_values.items())
    )
    rescued_names = F.filter(
        F.array_except(F.map_keys(raw_values), parsed_names),
        lambda name: raw_values[name].isNotNull(),
    )
    return with_columns_evaluated_once(
        mutations, _texts=F.map_from_arrays("image.name", "image.text")
    ).select(
        *(F.col(name).alias(f"_{name}") for name in ("slot", "row_key", "lsn", "seq")),
        raw_values.isNull().alias("_is_deleted"),
        F.map_from_entries(
            F.transform(rescued_names, lambda name: F.struct(name, raw_values[name]))
        ).alias("_rescued"),
        *(value.alias(name) for name, value in typed_values.items()),
    )
