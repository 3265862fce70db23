"""Jobs that incrementally update the ledger tables."""

from __future__ import annotations

import time
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from weirflow.functions.times import audit_time, utc_date
from weirflow.operators.dedup import deduplicate_stream
from weirflow.operators.merge import KeyedTable
from weirflow.plans.ledger import layers
from weirflow.sources import json_lines
from weirflow.sources.landed_schema import FieldTree, EvolvingSchema
from weirflow.sources.micro_batches import (
    CHECKPOINT,
    MICRO_BATCH,
    BatchId,
    append_batch,
)
from weirflow.sources.tables import Table, repartition_evenly, create_empty_df
from weirflow.streaming.runner import (
    RunReport,
    StreamOptions,
    await_query,
    await_queries,
)
from weirflow.streaming.sinks import (
    start_aggregate_sink,
    start_append_sink,
    start_foreach_batch_sink,
)
from weirflow.workspace import materialize

# Fields with known types are declared so that their types do not depend on the contents of the first files.
DECLARED_FIELDS = {
    **layers.CORE_FIELDS,
    "memo": "string",
    "quantity": "bigint",
    "posted": "boolean",
}

_SUMMARY_SCHEMA = (
    "customer_id string, event_date date, transaction_count bigint, total_amount double, "
    "last_transaction_at timestamp, has_high_value_txn boolean"
)
_LINE_SCHEMA = "line_id bigint, landed_at timestamp, body string"
_DERIVED_COLUMNS = ("ingested_at", "event_date", "is_high_value")
_POLL_INTERVAL_SECONDS = 1


def summary_table(table: Table) -> KeyedTable:
    """Wrap ``table`` as the keyed summary table, partitioned by ``event_date``."""
    return KeyedTable(
        table.with_schema(_SUMMARY_SCHEMA),
        layers.SUMMARY_KEYS,
        partition_by="event_date",
    )


@dataclass
class LedgerJob:
    """Ingests JSON Lines files from ``input_folder`` into four tables in ``namespace``.

    Each layer runs as a separate streaming query that reads its upstream table incrementally.

    Attributes:
        schema_location: Where the schema inferred from the first files is persisted for later runs.
        namespace: A folder or catalog schema for the tables ``raw``, ``base``, ``staging`` and ``summary``.
        clock: A fixed ingestion time, for reproducible runs.
        strict: Fail on an unparseable amount or timestamp instead of treating it as null.
        add_new_columns: Rescan the landed files on startup and add columns for new fields.
            Until then, their values are kept in ``_rescued``.
    """

    spark: SparkSession
    input_folder: str
    schema_location: str
    namespace: str
    options: StreamOptions
    clock: datetime | None = None
    strict: bool = False
    add_new_columns: bool = False

    def run(self) -> list[RunReport]:
        """Run all layers concurrently until stopped, or sequentially if no trigger is set."""
        if self.options.trigger is None:
            return [await_query(query) for query in self.start_layers()]
        return await_queries(*self.start_layers())

    def start_layers(self) -> Iterator[StreamingQuery]:
        """Lazily start each layer in order. With a trigger set, block until the first JSON object has landed."""
        return (
            start()
            for start in (
                self.start_raw,
                self.start_base,
                self.start_staging,
                self.start_summary,
            )
        )

    def start_raw(self) -> StreamingQuery:
        """Append the JSON objects from each newly landed file to the raw table."""
        return start_append_sink(self._raw_rows, self.raw, "ledger_raw", self.options)

    def start_base(self) -> StreamingQuery:
        """Cast new raw rows and append those with a transaction ID to the base table."""
        return start_append_sink(
            self._base_rows, self.base, "ledger_base", self.options
        )

    def start_staging(self) -> StreamingQuery:
        """Add feature columns to new base rows and append those with a customer ID to the staging table."""
        return start_append_sink(
            self._staging_rows, self.staging, "ledger_staging", self.options
        )

    def start_summary(self) -> StreamingQuery:
        """Update the customer-day summary with the new staging rows."""
        daily_summary = layers.build_summary_layer(
            self.staging.stream(self.options.max_batch_bytes), "quality"
        )
        return start_aggregate_sink(
            daily_summary, self.summary, "ledger_summary", self.options
        )

    @property
    def raw(self) -> Table:
        """The raw table."""
        return Table.within(self.spark, self.namespace, "raw", self._raw_rows.schema)

    @property
    def base(self) -> Table:
        """The base table."""
        return Table.within(self.spark, self.namespace, "base", self._base_rows.schema)

    @property
    def staging(self) -> Table:
        """The staging table."""
        return Table.within(
            self.spark, self.namespace, "staging", self._staging_rows.schema
        )

    @property
    def summary(self) -> KeyedTable:
        """The summary table."""
        return summary_table(Table.within(self.spark, self.namespace, "summary"))

    @cached_property
    def _raw_rows(self) -> DataFrame:
        lines = json_lines.stream_lines(
            self.spark, self.input_folder, self.options.max_batch_bytes
        )
        return (
            self._fields()
            .parse(lines)
            .withColumn("ingested_at", audit_time(self.clock))
        )

    def _fields(self) -> FieldTree:
        schema = EvolvingSchema(
            Table(self.spark, self.schema_location), DECLARED_FIELDS, _DERIVED_COLUMNS
        )
        if schema.location.exists() and not self.add_new_columns:
            return schema.fields()
        while True:
            lines = json_lines.read_lines(self.spark, self.input_folder)
            fields = schema.extend(lines, (self.clock or datetime.now(UTC)).date())
            if schema.location.exists() or self.options.trigger is None:
                return fields
            time.sleep(_POLL_INTERVAL_SECONDS)

    @cached_property
    def _base_rows(self) -> DataFrame:
        return layers.build_base_layer(
            self.raw.stream(self.options.max_batch_bytes), "quality", self.strict
        )

    @cached_property
    def _staging_rows(self) -> DataFrame:
        return layers.build_staging_layer(
            self.base.stream(self.options.max_batch_bytes), "quality"
        )


@dataclass(frozen=True)
class EvolvingRawTable:
    """A raw table at the path ``location`` with schema evolution: new fields, including nested ones, become typed columns.

    Input lines have ``line_id``, ``landed_at`` and ``body``. Existing rows are not rewritten, and
    read as null for fields that were added later.
    """

    spark: SparkSession
    location: str
    schema_location: str

    def follow(
        self, lines: DataFrame, options: StreamOptions, name: str = "evolving_raw"
    ) -> StreamingQuery:
        """For each micro-batch, evolve the stored schema and then append the lines that are JSON objects."""

        def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            min_landed_date, line_count = batch_df.agg(
                F.min(utc_date("landed_at")), F.count("*")
            ).first()
            batch_df = repartition_evenly(batch_df, "line_id", line_count)
            append_batch(
                Table(self.spark, self.location),
                self._schema.extend(batch_df, min_landed_date).parse(batch_df),
                batch_id,
            )

        return start_foreach_batch_sink(
            lines.to(StructType.fromDDL(_LINE_SCHEMA)), process_batch, name, options
        )

    def read(self) -> DataFrame:
        """Read all rows using the current schema."""
        return self._read(self._schema.fields())

    def unfolded(self) -> DataFrame:
        """Unpivot to one row per line and value, with the field's type and the earliest date of the batch that added it."""
        fields = self._schema.fields()
        return fields.unfold(self._read(fields), "line_id")

    @property
    def _schema(self) -> EvolvingSchema:
        reserved = ("line_id", "landed_at", CHECKPOINT, MICRO_BATCH)
        return EvolvingSchema(
            Table(self.spark, self.schema_location), reserved=reserved
        )

    def _read(self, fields: FieldTree) -> DataFrame:
        schema = fields.parse(
            create_empty_df(self.spark, StructType.fromDDL(_LINE_SCHEMA))
        ).schema
        return Table(self.spark, self.location, schema).read_or_empty()


def start_dedup(
    base: DataFrame, target: Table, options: StreamOptions, name: str = "ledger_dedup"
) -> StreamingQuery:
    """Append deduplicated transaction versions. Duplicates are dropped however late they arrive; corrections are kept."""
    deduplicated = deduplicate_stream(base.select(*layers.TRANSACTION_COLUMNS))
    return start_foreach_batch_sink(
        deduplicated, partial(append_batch, target), name, options, "update"
    )


def start_watermarked_summary(
    staging: DataFrame,
    summary: KeyedTable,
    watermark_delay: str,
    options: StreamOptions,
    name: str = "closing_summary",
) -> StreamingQuery:
    """Maintain the summary with a watermark to bound state. The ``staged_lines`` metric includes late transactions."""
    observed = staging.observe("intake", F.count("*").alias("staged_lines"))
    return start_aggregate_sink(
        layers.build_watermarked_summary_layer(observed, watermark_delay),
        summary,
        name,
        options,
    )


def merge_into_summary(staging: DataFrame, summary: KeyedTable) -> DataFrame:
    """Merge transactions into the summary and return the upserted rows. The input must not already be counted in it."""
    increments = layers.build_summary_layer(staging)
    restated = materialize(
        layers.restate_summary(summary.read(), increments), "restated"
    )
    summary.merge(restated.select(*increments.columns))
    return restated
