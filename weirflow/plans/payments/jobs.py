"""Payments jobs: a batch rebuild of all layers and an incremental streaming aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirflow.functions.numbers import read_decimal
from weirflow.operators.lookup import broadcast_if_small
from weirflow.operators.merge import KeyedTable
from weirflow.plans.payments import layers
from weirflow.sources.micro_batches import BatchId
from weirflow.sources.tables import Table
from weirflow.streaming.runner import StreamOptions
from weirflow.streaming.sinks import start_foreach_batch_sink
from weirflow.streaming.state import BatchStateStore
from weirflow.workspace import materialize

_STATUS_TOTALS_SCHEMA = (
    "currency string, status string, payment_count bigint, total_amount decimal(28,2)"
)
_TOTALS_STATE_SCHEMA = f"{_STATUS_TOTALS_SCHEMA}, amount_count bigint"
_PAYMENT_STRUCT = "struct<currency string, status string, amount decimal(18,2)>"
_CURRENT_SCHEMA = f"""
    payment_id string, received_at timestamp, record_id bigint,
    payment {_PAYMENT_STRUCT}, replaced {_PAYMENT_STRUCT}, stored_by string
"""


def rebuild_layers(records: DataFrame, namespace: str) -> DataFrame:
    """Overwrite raw, base, staging and summary in order, each reading the previous table, and return the summary."""
    spark = records.sparkSession
    raw = Table.within(spark, namespace, "raw").replace(records)
    base = Table.within(spark, namespace, "base").replace(layers.build_base_layer(raw))
    staging = Table.within(spark, namespace, "staging").replace(
        layers.build_staging_layer(base)
    )
    return Table.within(spark, namespace, "summary").replace(
        layers.build_summary_layer(staging)
    )


def status_totals(spark: SparkSession, namespace: str) -> Table:
    """Return the output table maintained by ``start_status_totals``."""
    return Table.within(spark, namespace, "status_totals").with_schema(
        _STATUS_TOTALS_SCHEMA
    )


def current_payments(table: Table) -> KeyedTable:
    """Wrap ``table`` as a keyed table of the latest record for each payment.

    ``stored_by`` identifies the micro-batch that wrote the record, and ``replaced`` holds the values it overwrote.
    """
    return KeyedTable(
        table.with_schema(_CURRENT_SCHEMA), ["payment_id"], layers.RECEIPT_ORDER
    )


def start_status_totals(
    records: DataFrame, namespace: str, options: StreamOptions
) -> StreamingQuery:
    """Start a query that maintains ``status_totals`` per currency and status as payments are inserted and updated.

    The latest records are upserted into the ``current`` table and added to the totals, and the records they
    supersede are subtracted. Retries are idempotent: a retried micro-batch recovers its changes from ``current`` and
    starts from the same totals as its first attempt. The first micro-batch of a checkpoint recomputes the totals
    from the whole table.
    """
    spark = records.sparkSession
    query_name = "payment_totals"
    current = current_payments(Table.within(spark, namespace, "current"))
    state_store = BatchStateStore(
        f"{options.checkpoint}/{query_name}_sums", _TOTALS_STATE_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        changes = materialize(
            _get_changed_records(
                materialize(layers.get_latest_records(batch_df)),
                current.read(),
                batch_id,
            ),
            "changes",
        )
        current.merge(changes)
        if batch_id.number:
            deltas = _to_signed_deltas(changes, "payment", 1).union(
                _to_signed_deltas(changes, "replaced", -1)
            )
            deltas = deltas.union(state_store.before(spark, batch_id.number))
        else:
            deltas = _to_signed_deltas(current.read(), "payment", 1)
        totals = deltas.groupBy("currency", "status").agg(
            *(F.sum(name).alias(name) for name in deltas.columns[2:])
        )
        saved_totals = state_store.save(
            totals.filter("payment_count > 0"), batch_id.number
        )
        total_amount = F.when(F.col("amount_count") > 0, F.col("total_amount")).alias(
            "total_amount"
        )
        status_totals(spark, namespace).replace(
            saved_totals.select("currency", "status", "payment_count", total_amount)
        )

    payment = F.struct(
        "currency", "status", read_decimal(F.col("amount")).alias("amount")
    ).alias("payment")
    valid_records = records.filter(F.col("payment_id").isNotNull()).select(
        "payment_id", *layers.RECEIPT_ORDER, payment
    )
    return start_foreach_batch_sink(valid_records, process_batch, query_name, options)


def _get_changed_records(
    incoming: DataFrame, current: DataFrame, batch_id: BatchId
) -> DataFrame:
    """Return incoming records that are new, supersede the stored record, or were written by this same micro-batch."""
    matched = current.join(
        broadcast_if_small(incoming.select("payment_id")), "payment_id", "left_semi"
    )
    stored = F.col("stored")
    order_by = layers.RECEIPT_ORDER
    is_newer = stored.isNull() | (
        F.struct(*order_by) > F.struct(*(stored[name].alias(name) for name in order_by))
    )
    is_retry = stored["stored_by"] == batch_id.partition
    replaced = F.when(is_retry, stored["replaced"]).otherwise(stored["payment"])
    return (
        incoming.join(
            matched.select("payment_id", F.struct("*").alias("stored")),
            "payment_id",
            "left",
        )
        .filter(is_newer | is_retry)
        .select(
            *incoming.columns,
            replaced.alias("replaced"),
            F.lit(batch_id.partition).alias("stored_by"),
        )
    )


def _to_signed_deltas(records: DataFrame, struct_column: str, sign: int) -> DataFrame:
    payments = records.filter(F.col(struct_column).isNotNull()).select(
        f"{struct_column}.*"
    )
    return payments.select(
        "currency",
        "status",
        F.lit(sign).alias("payment_count"),
        (sign * F.col("amount")).alias("total_amount"),
        F.when(F.col("amount").isNotNull(), sign).otherwise(0).alias("amount_count"),
    )
