"""Transformations for each ledger layer. All accept batch or streaming DataFrames."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from weirflow.functions.numbers import read_double
from weirflow.functions.times import audit_time, read_time, utc_date
from weirflow.operators.dedup import latest_by_key
from weirflow.operators.expectations import Expectation, apply_expectations
from weirflow.sources.json_lines import with_json_fields

HIGH_VALUE_AMOUNT = 1000.0

# JSON fields used by the layers. Amounts and timestamps remain strings until the base layer parses them.
CORE_FIELDS = {
    "transaction_id": "identifier",
    "customer_id": "identifier",
    "amount": "string",
    "event_time": "string",
    "currency": "identifier",
}

BASE_RULES = (
    Expectation("non_null_transaction_id", "transaction_id IS NOT NULL", "drop"),
    Expectation("non_negative_amount", "amount >= 0", "warn"),
)
STAGING_RULES = (
    Expectation("non_null_customer_id", "customer_id IS NOT NULL", "drop"),
)
SUMMARY_RULES = (Expectation("event_date_present", "event_date IS NOT NULL", "warn"),)

TRANSACTION_COLUMNS = ["transaction_id", "customer_id", "amount", "event_time"]
SUMMARY_KEYS = ["customer_id", "event_date"]


def build_raw_layer(lines: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Keep the lines that are JSON objects, extract their core fields and add the ingestion time."""
    records = (
        with_json_fields(lines, CORE_FIELDS)
        .filter("is_object")
        .drop("is_object", "body")
    )
    return records.withColumn("ingested_at", audit_time(clock))


def cast_raw_columns(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``amount`` and ``event_time``, defaulting a null event time to the ingestion time.

    An unparseable value is treated as null, or fails the query if ``strict``.
    """
    parsed_columns = {
        "amount": read_double(F.col("amount")),
        "event_time": read_time(F.col("event_time")),
    }
    if strict:
        parsed_columns = {
            name: _raise_on_cast_failure(name, value)
            for name, value in parsed_columns.items()
        }
    return raw.withColumns(
        {
            **parsed_columns,
            "event_time": F.coalesce(parsed_columns["event_time"], "ingested_at"),
        }
    )


def _raise_on_cast_failure(name: str, value: Column) -> Column:
    error_message = F.concat(F.lit(f"Unreadable {name}: "), name)
    return F.coalesce(
        value, F.when(F.col(name).isNotNull(), F.raise_error(error_message))
    )


def build_base_layer(
    raw: DataFrame, observation: Observation | str | None = None, strict: bool = False
) -> DataFrame:
    """Cast raw columns and drop rows without a transaction ID. Negative and null amounts are counted but kept."""
    return apply_expectations(cast_raw_columns(raw, strict), BASE_RULES, observation)


def with_features(
    base: DataFrame, high_value_threshold: float = HIGH_VALUE_AMOUNT
) -> DataFrame:
    """Add ``event_date`` and ``is_high_value``. The flag is null when the amount is null."""
    return base.withColumns(
        {
            "event_date": utc_date("event_time"),
            "is_high_value": F.col("amount") >= high_value_threshold,
        }
    )


def build_staging_layer(
    base: DataFrame, observation: Observation | str | None = None
) -> DataFrame:
    """Add feature columns and drop transactions without a customer ID."""
    return apply_expectations(with_features(base), STAGING_RULES, observation)


def summary_aggregates() -> list[Column]:
    """Return the aggregate expressions for the customer-day summary."""
    return [
        F.count("*").alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        F.max("event_time").alias("last_transaction_at"),
        F.max("is_high_value").alias("has_high_value_txn"),
    ]


def build_summary_layer(
    staging: DataFrame, observation: Observation | str | None = None
) -> DataFrame:
    """Aggregate by customer and day. Streaming state is never evicted, so late rows are always included."""
    return apply_expectations(
        staging.groupBy(*SUMMARY_KEYS).agg(*summary_aggregates()),
        SUMMARY_RULES,
        observation,
    )


def build_watermarked_summary_layer(
    staging: DataFrame, watermark_delay: str
) -> DataFrame:
    """Summarize a stream, evicting a day's state and dropping its late rows ``watermark_delay`` after the day ends."""
    daily_windows = staging.withWatermark("event_time", watermark_delay).groupBy(
        "customer_id", F.window("event_time", "1 day")
    )
    summary = daily_windows.agg(*summary_aggregates())
    return summary.withColumn("window", utc_date("window.start")).withColumnRenamed(
        "window", "event_date"
    )


def restate_summary(existing_summary: DataFrame, increments: DataFrame) -> DataFrame:
    """Combine the aggregates of new transactions with the matching rows of the existing summary.

    The result contains the updated totals, ``merge_action``, and the previous count and amount.
    """
    previous = existing_summary.select(*SUMMARY_KEYS, F.struct("*").alias("_stored"))
    previous_row = F.col("_stored")
    old_amount = previous_row["total_amount"]
    new_amount = F.col("total_amount")
    return increments.join(previous, SUMMARY_KEYS, "left").select(
        *SUMMARY_KEYS,
        (
            F.col("transaction_count")
            + F.coalesce(previous_row["transaction_count"], F.lit(0))
        ).alias("transaction_count"),
        F.coalesce(old_amount + new_amount, old_amount, new_amount).alias(
            "total_amount"
        ),
        F.greatest("last_transaction_at", previous_row["last_transaction_at"]).alias(
            "last_transaction_at"
        ),
        F.greatest("has_high_value_txn", previous_row["has_high_value_txn"]).alias(
            "has_high_value_txn"
        ),
        F.when(previous_row.isNull(), "inserted")
        .otherwise("updated")
        .alias("merge_action"),
        previous_row["transaction_count"].alias("previous_count"),
        old_amount.alias("previous_amount"),
    )


def get_latest_versions(base: DataFrame) -> DataFrame:
    """Return the latest version of each transaction by landing time, with its ``version_count``."""
    versions = base.select(
        "transaction_id", "line_id", "customer_id", "amount", "event_time", "landed_at"
    )
    return latest_by_key(
        versions, ["transaction_id"], ["landed_at", "line_id"], "version_count"
    ).drop("landed_at")
