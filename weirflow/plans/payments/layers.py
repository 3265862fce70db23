"""Transformations for each layer of the payments pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.functions.numbers import read_decimal
from weirflow.functions.times import read_time
from weirflow.operators.dedup import latest_by_key

SUCCESS_STATUS = "succeeded"
RECEIPT_ORDER = ["received_at", "record_id"]


def is_successful() -> Column:
    """Return whether ``status`` exactly matches ``SUCCESS_STATUS``. A null status yields false rather than null."""
    return F.col("status").eqNullSafe(SUCCESS_STATUS)


def get_latest_records(raw: DataFrame) -> DataFrame:
    """Return the latest record received for each payment. Records with a null ID are treated as one payment."""
    return latest_by_key(raw, ["payment_id"], RECEIPT_ORDER)


def build_base_layer(raw: DataFrame) -> DataFrame:
    """Deduplicate by payment ID, parsing ``amount`` as a decimal and ``created_at`` as a timestamp."""
    return get_latest_records(raw).select(
        "payment_id",
        read_decimal(F.col("amount")).alias("amount"),
        "currency",
        "status",
        read_time(F.col("created_at")).alias("created_at"),
    )


def build_staging_layer(base: DataFrame) -> DataFrame:
    """Add the ``is_successful`` flag to each payment."""
    return base.withColumn("is_successful", is_successful())


def build_summary_layer(staging: DataFrame) -> DataFrame:
    """Return the total amount and count of successful payments per currency."""
    return (
        staging.filter("is_successful")
        .groupBy("currency")
        .agg(
            F.sum("amount").alias("total_amount"),
            F.count("payment_id").alias("transaction_count"),
        )
    )


def find_conflicting_duplicates(raw: DataFrame) -> DataFrame:
    """Find payments whose records differ in amount, currency or status, so deduplication order affects the result."""
    fields = ("amount", "currency", "status")
    records = raw.filter(F.col("payment_id").isNotNull()).withColumn(
        "amount", read_decimal(F.col("amount"))
    )
    # count_distinct ignores nulls, but null must count as a distinct value here.
    distinct_counts = [
        (F.count_distinct(name) + F.max(F.col(name).isNull().cast("int"))).alias(
            f"{name}_variants"
        )
        for name in fields
    ]
    payment_stats = records.groupBy("payment_id").agg(
        F.count("*").alias("record_count"),
        *distinct_counts,
        (F.max(is_successful()) != F.min(is_successful())).alias("success_disputed"),
    )
    return payment_stats.filter(
        F.greatest(*(f"{name}_variants" for name in fields)) > 1
    )
