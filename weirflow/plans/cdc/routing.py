"""Compute record sizes and the partition keys that route a source row's changes to the same shard."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.functions.evaluation import with_columns_evaluated_once
from weirflow.functions.log_positions import lsn_text
from weirflow.operators.packing import BatchLimits
from weirflow.plans.cdc import envelopes, rows
from weirflow.plans.cdc.frames import payload_bytes
from weirflow.session import get_parallelism

KEY_MODES = ("primary_key", "fallback")
FALLBACKS = ("lsn", "table", "static")
MAX_KEY_LENGTH = 256
MAX_INFLIGHT_BYTES = 134_217_728
HOT_KEY_SHARE = 0.001

# Error bound of a frequent-items sketch with n counters: _SKETCH_ERROR * total count / n.
_SKETCH_ERROR = 3.5
_MAX_MERGING_TASKS = 1024


@dataclass(frozen=True)
class KeyPolicy:
    """Partition key strategy. Mode ``primary_key`` uses the primary key if present, otherwise the fallback.

    Mode ``fallback`` ignores the primary key. The ``lsn`` fallback distributes records most evenly, ``table``
    preserves per-table order, and ``static`` preserves global order by using ``static_value`` as the key.
    """

    mode: str = "primary_key"
    fallback: str = "lsn"
    static_value: str | None = None

    def __post_init__(self) -> None:
        if self.mode not in KEY_MODES:
            raise ValueError(
                f"The key mode must be one of {KEY_MODES}, not {self.mode!r}."
            )
        if self.fallback not in FALLBACKS:
            raise ValueError(
                f"The fallback must be one of {FALLBACKS}, not {self.fallback!r}."
            )
        if self.fallback == "static" and not self.static_value:
            raise ValueError("The static fallback needs a non-empty static_value.")

    def fallback_key(self) -> Column:
        """Build the key for events not routed by primary key. Expects ``lsn`` and ``table_name`` columns."""
        if self.fallback == "static":
            return F.lit(self.static_value)
        lsn_key = lsn_text(F.col("lsn"))
        if self.fallback == "table":
            return F.when(
                F.col("table_name") != envelopes.UNKNOWN_TABLE, F.col("table_name")
            ).otherwise(lsn_key)
        return lsn_key


def hash_if_too_long(key: Column) -> Column:
    """Return the key, or its SHA-256 hash if it exceeds the sink's key length limit."""
    return F.when(F.length(key) > MAX_KEY_LENGTH, F.sha2(key, 256)).otherwise(key)


def _with_table_name(events: DataFrame) -> DataFrame:
    parsed = envelopes.with_envelope(events, "schema: variant, table: variant")
    return parsed.withColumn("table_name", envelopes.table_name())


def _routing_key_part(entry: Column) -> Column:
    """Format a primary key entry as ``name=value``, falling back to the row image if the entry has no value."""
    entry_value = F.when(~F.is_variant_null(entry["value"]), entry["value"])
    return rows.key_part(
        entry["name"], F.coalesce(entry_value, rows.image_entry(entry["name"])["value"])
    )


def with_routing(events: DataFrame, policy: KeyPolicy = KeyPolicy()) -> DataFrame:
    """Add the ``partition_key``, ``key_source``, ``is_hashed`` and ``record_size`` columns.

    Primary keys are formatted as ``schema.table:a=1|b=2``. Key columns without a value are omitted, so a partial
    key can still be used for routing. The record size is the combined size of the payload and key, in bytes.
    """
    if policy.mode == "primary_key":
        with_key_parts = with_columns_evaluated_once(
            rows.with_entries(events),
            _parts=F.concat_ws("|", F.transform("pk", _routing_key_part)),
        )
    else:
        with_key_parts = _with_table_name(events).withColumn("_parts", F.lit(""))
    has_primary_key = (F.col("_parts") != "") & (
        F.col("table_name") != envelopes.UNKNOWN_TABLE
    )
    key = F.when(has_primary_key, F.concat_ws(":", "table_name", "_parts")).otherwise(
        policy.fallback_key()
    )
    keyed = with_key_parts.withColumn("_key", key).select(
        *events.columns,
        hash_if_too_long(F.col("_key")).alias("partition_key"),
        F.when(has_primary_key, "primary_key")
        .otherwise(policy.fallback)
        .alias("key_source"),
        (F.length("_key") > MAX_KEY_LENGTH).alias("is_hashed"),
    )
    return keyed.withColumn(
        "record_size", payload_bytes() + F.octet_length("partition_key")
    )


def fallback_keys(events: DataFrame, static_value: str) -> DataFrame:
    """Return each event's partition key under every fallback strategy."""
    policies = [KeyPolicy("fallback", fallback, static_value) for fallback in FALLBACKS]
    keys = [
        hash_if_too_long(policy.fallback_key()).alias(f"{policy.fallback}_key")
        for policy in policies
    ]
    return _with_table_name(events).select("slot", "seq", *keys)


def with_size_route(
    records: DataFrame,
    limits: BatchLimits = BatchLimits(),
    max_inflight_bytes: int = MAX_INFLIGHT_BYTES,
) -> DataFrame:
    """Add ``route``: regular, oversize (must be sent alone) or rejected (exceeds the in-flight byte limit)."""
    size = F.col("record_size")
    route = (
        F.when(size > max_inflight_bytes, "rejected")
        .when(size > limits.max_bytes, "oversize")
        .otherwise("regular")
    )
    return records.withColumn("route", route)


def find_hot_keys(records: DataFrame, share: float = HOT_KEY_SHARE) -> DataFrame:
    """Find all keys with at least ``share`` of the records. Keys below ``share / 2`` are never returned.

    Each task emits one fixed-size frequent-items sketch regardless of key cardinality, and the sketches are
    merged in two stages. Estimates never undercount, and overcount by at most ``share / 2`` of all records.
    """
    num_counters = math.ceil(2 * _SKETCH_ERROR / share)
    merge_bucket = F.spark_partition_id() % min(
        get_parallelism(records.sparkSession), _MAX_MERGING_TASKS
    )
    sketches = records.groupBy(merge_bucket).agg(
        F.expr(f"approx_top_k_accumulate(partition_key, {num_counters})").alias(
            "sketch"
        ),
        F.count("*").alias("events"),
    )
    # Group by a constant: otherwise a task with no input would emit an empty sketch, which Spark cannot serialize.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {num_counters})"
        ).alias("frequent"),
        F.sum("events").alias("total_events"),
    )
    key_estimates = merged.select(
        F.inline("frequent").alias("partition_key", "estimated_events"), "total_events"
    )
    return key_estimates.filter(
        F.col("estimated_events") / F.col("total_events") >= share
    )
