"""Payment queries over ``raw_payments``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirflow.operators import merge
from weirflow.plans import CUTOFF
from weirflow.plans.payments import jobs, layers
from weirflow.sources.inputs import get_input_table, load
from weirflow.streaming.runner import StreamOptions, await_query
from weirflow.workspace import materialize, resolve_output_table, create_working_folder


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per payment, with a success flag."""
    return layers.build_staging_layer(
        layers.build_base_layer(load(spark, data_dir, "raw_payments"))
    )


def summary_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all payment layers to the ``target`` namespace and return successful payment totals per currency."""
    return jobs.rebuild_layers(
        load(spark, data_dir, "raw_payments"),
        target or create_working_folder(spark, "payments"),
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments that have conflicting duplicate records."""
    return layers.find_conflicting_duplicates(load(spark, data_dir, "raw_payments"))


def upsert(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    target: str | None = None,
) -> DataFrame:
    """Write the payments as of ``cutoff``, upsert the later records, and return every row with its merge action."""
    keys = ["payment_id"]
    records = load(spark, data_dir, "raw_payments").filter(
        F.col("payment_id").isNotNull()
    )
    is_before_cutoff = F.col("received_at") < cutoff
    columns = [*keys, "record_id", "amount", "currency", "status", "created_at"]
    snapshot = layers.get_latest_records(records.filter(is_before_cutoff)).select(
        *columns
    )
    updates = materialize(
        layers.get_latest_records(records.filter(~is_before_cutoff)).select(*columns),
        "new-payments",
    )
    table = merge.KeyedTable(resolve_output_table(spark, target, snapshot.schema), keys)
    table.replace(snapshot)
    merge_actions = merge.upsert(
        table.read().select(*keys), updates.select(*keys), keys
    )
    changes = materialize(
        merge_actions.filter(F.col("merge_action") != "kept"), "merge-actions"
    )
    table.upsert(updates)
    return table.read().join(changes, keys, "left").fillna({"merge_action": "kept"})


def stream_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream records into totals per currency and status in the ``target`` namespace, counting each payment once."""
    source_table = get_input_table(spark, data_dir, "raw_payments")
    options = StreamOptions.catch_up(source_table.read())
    namespace = target or create_working_folder(spark, "payments")
    await_query(
        jobs.start_status_totals(
            source_table.stream(options.max_batch_bytes), namespace, options
        )
    )
    return jobs.status_totals(spark, namespace).read_or_empty()
