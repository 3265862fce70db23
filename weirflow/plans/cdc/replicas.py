"""Reconstruct source rows from changes that may be duplicated or out of order.

Each change produces one *mutation* of its row: an upsert or a delete. A primary key change also produces
a delete for the old key. A row's state is its latest mutation in log order. This is computed as an
aggregation, so neither arrival order nor duplicates affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirflow.functions.evaluation import bind_once
from weirflow.functions.json_values import as_boolean, as_integer, as_string
from weirflow.functions.numbers import read_decimal
from weirflow.operators.compaction import DEFAULT_FILE_BYTES, CompactionReport
from weirflow.operators.dedup import latest_by_key
from weirflow.operators.merge import KeyedTable
from weirflow.plans.cdc import rows
from weirflow.plans.cdc.frames import EVENT_KEY, LOG_ORDER
from weirflow.plans.cdc.rows import SOURCE_ROW_KEY
from weirflow.sources.tables import Table
from weirflow.streaming.runner import StreamOptions
from weirflow.streaming.sinks import start_upsert_sink
from weirflow.workspace import materialize

ORDERS_TABLE = "public.orders"

_REPLICA_SCHEMA = "slot string, table_name string, row_key string, lsn bigint, seq bigint, row_text string"


def to_row_mutations(
    changes: DataFrame, output_col: str, row_value: Column
) -> DataFrame:
    """Convert ``extract_keyed_changes`` output to mutations. ``output_col`` is ``row_value``, or null for a delete."""
    with_values = changes.withColumn(
        output_col, F.when(F.col("change_kind") != "delete", row_value)
    )
    current_key_mutation = F.struct("row_key", output_col)
    old_key_tombstone = F.struct(
        F.col("moved_from").alias("row_key"), F.lit(None).alias(output_col)
    )
    mutations = with_values.select(
        "slot",
        "table_name",
        *LOG_ORDER,
        F.inline(F.array(current_key_mutation, old_key_tombstone)),
    )
    return mutations.filter(F.col("row_key").isNotNull()).select(
        *SOURCE_ROW_KEY, *LOG_ORDER, output_col
    )


def get_latest_mutations(mutations: DataFrame) -> DataFrame:
    """Return the latest mutation in log order for each source row."""
    return latest_by_key(mutations, SOURCE_ROW_KEY, LOG_ORDER)


def _to_text_mutations(events: DataFrame) -> DataFrame:
    return to_row_mutations(
        rows.extract_keyed_changes(events), "row_text", rows.row_text()
    )


class Replica:
    """A stored copy of all source rows, serialized as text.

    A deleted row is kept as a tombstone with its LSN, so that an older, late-arriving change
    cannot reinsert it.
    """

    def __init__(self, table: Table) -> None:
        self._stored = KeyedTable(
            table.with_schema(_REPLICA_SCHEMA), SOURCE_ROW_KEY, LOG_ORDER
        )

    def read(self) -> DataFrame:
        """Return the current rows, excluding tombstones, each with the ``lsn`` of its latest change."""
        return self._stored.read().filter(F.col("row_text").isNotNull()).drop("seq")

    def follow(
        self,
        event_stream: DataFrame,
        options: StreamOptions,
        query_name: str = "cdc_apply",
    ) -> StreamingQuery:
        """Start a streaming query that merges each micro-batch of events into the replica."""
        return start_upsert_sink(
            _to_text_mutations(event_stream), self._stored, query_name, options
        )

    def catch_up(self, events: DataFrame) -> DataFrame:
        """Merge a batch of events and return the net inserts, updates and deletes."""
        existing = self._stored.read().select(
            *SOURCE_ROW_KEY,
            F.struct(*LOG_ORDER).alias("stored_position"),
            F.col("row_text").alias("old_row_text"),
        )
        is_newer = F.col("stored_position").isNull() | (
            F.struct(*LOG_ORDER) > F.col("stored_position")
        )
        joined = get_latest_mutations(_to_text_mutations(events)).join(
            existing, SOURCE_ROW_KEY, "left"
        )
        newer_mutations = materialize(
            joined.filter(is_newer).drop("stored_position"), "catch-up"
        )
        self._stored.merge(newer_mutations.drop("old_row_text"))
        old = F.col("old_row_text")
        new = F.col("row_text")
        action = (
            F.when(old.isNull(), "inserted")
            .when(new.isNull(), "deleted")
            .otherwise("updated")
        )
        net_changes = newer_mutations.filter(~old.eqNullSafe(new))
        return net_changes.select(
            *SOURCE_ROW_KEY,
            action.alias("merge_action"),
            old,
            new.alias("new_row_text"),
        )

    def apply(self, events: DataFrame) -> None:
        """Merge a batch of events into the replica."""
        self._stored.merge(get_latest_mutations(_to_text_mutations(events)))

    def compact(self, target_file_bytes: int = DEFAULT_FILE_BYTES) -> CompactionReport:
        """Compact the merged batches into the base table."""
        return self._stored.compact(target_file_bytes)


def find_replica_drift(events: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find missing, stale and ghost (deleted at the source) rows in a replica built only from ``deliveries``."""
    with_deliveries = _to_text_mutations(events).join(deliveries, EVENT_KEY, "left")
    log_position = F.struct(*LOG_ORDER)
    row_states = with_deliveries.groupBy(*SOURCE_ROW_KEY).agg(
        F.max_by("row_text", log_position).alias("expected_row_text"),
        F.max_by(
            "row_text", F.when(F.col("settled_at").isNotNull(), log_position)
        ).alias("actual_row_text"),
    )
    expected = F.col("expected_row_text")
    actual = F.col("actual_row_text")
    drift_type = (
        F.when(actual.isNull(), "missing")
        .when(expected.isNull(), "ghost")
        .otherwise("stale")
    )
    return row_states.filter(~expected.eqNullSafe(actual)).select(
        *SOURCE_ROW_KEY, drift_type.alias("damage"), expected, actual
    )


def consolidated_orders(events: DataFrame) -> DataFrame:
    """Return the current orders from all databases as one typed table. Values of the wrong JSON type become null."""
    parsers = {
        "id": as_integer,
        "customer_id": as_integer,
        "status": as_string,
        "total": lambda value: read_decimal(rows.number_literal(value)),
        "paid": as_boolean,
        "note": as_string,
    }
    typed_columns = [
        bind_once(rows.image_entry(F.lit(name))["value"], parser).alias(name)
        for name, parser in parsers.items()
    ]
    latest = get_latest_mutations(
        to_row_mutations(
            rows.extract_keyed_changes(events, ORDERS_TABLE),
            "order",
            F.struct(*typed_columns),
        )
    )
    return latest.filter(F.col("order").isNotNull()).select(
        "slot", "row_key", "order.*", "lsn"
    )
