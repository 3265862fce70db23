"""Data quality audits of the rows that the ledger layers drop, modify or warn about. Each audit scans its input once."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.functions.json_values import as_string, json_type, with_json_object
from weirflow.functions.numbers import read_double
from weirflow.functions.times import audit_time, read_time, utc_date
from weirflow.operators.expectations import Expectation, passes_drop_rules
from weirflow.plans.ledger import layers
from weirflow.sources.json_lines import (
    is_compatible_type,
    explode_field_types,
    with_json_fields,
)


class CastFailureError(ValueError):
    """Raised in strict mode when an amount or timestamp cannot be parsed."""


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that do not reach staging, each with its first rejection ``reason``."""
    reason = (
        F.when(F.trim("body") == "", "blank")
        .when(~F.col("is_object"), "not_object")
        .when(F.col("transaction_id").isNull(), "null_transaction_id")
        .when(F.col("customer_id").isNull(), "null_customer_id")
    )
    classified = with_json_fields(lines, layers.CORE_FIELDS).select(
        "line_id", "file_name", reason.alias("reason"), "body"
    )
    return classified.filter(F.col("reason").isNotNull())


def find_cast_failures(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return non-null amounts and timestamps that fail to parse. If ``strict``, any failure raises ``CastFailureError``."""
    parsers = {"amount": read_double, "event_time": read_time}
    parsed = with_json_object(
        lines, "members", F.col("body"), "struct<amount:variant,event_time:variant>"
    )
    checks = []
    for name, parse in parsers.items():
        value = F.col("members")[name]
        text = value.cast("string")
        cast_failed = text.isNotNull() & parse(text).isNull()
        checks.append(
            F.struct(
                F.lit(name).alias("field_name"),
                value.alias("value"),
                cast_failed.alias("failed"),
            )
        )
    failed_values = parsed.select(
        "line_id", "file_name", F.inline(F.array(*checks))
    ).filter("failed")
    failures = failed_values.select(
        "line_id",
        "file_name",
        "field_name",
        F.replace(json_type(F.col("value")), F.lit("integer"), F.lit("number")).alias(
            "json_type"
        ),
        as_string(F.col("value")).alias("raw_value"),
    )
    if strict and (example := failures.first()):
        raise CastFailureError(
            f"Unreadable {example.field_name} in line {example.line_id} of {example.file_name}."
        )
    return failures


def reconcile_files(lines: DataFrame) -> DataFrame:
    """Return per-file row counts at each layer, with the total staged and dropped amounts."""
    in_base = F.col("is_object") & passes_drop_rules(layers.BASE_RULES)
    is_staged = in_base & passes_drop_rules(layers.STAGING_RULES)
    records = with_json_fields(lines, layers.CORE_FIELDS).withColumn(
        "amount", read_double(F.col("amount"))
    )
    amount = F.coalesce("amount", F.lit(0.0))
    return records.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if("is_object").alias("raw_count"),
        F.count_if(in_base).alias("base_count"),
        F.count_if(is_staged).alias("staging_count"),
        F.sum(F.when(is_staged, amount).otherwise(0.0)).alias("staged_amount"),
        F.sum(F.when(is_staged, 0.0).otherwise(amount)).alias("dropped_amount"),
    )


def build_expectation_report(
    lines: DataFrame,
    base_rules: Sequence[Expectation] = layers.BASE_RULES,
    staging_rules: Sequence[Expectation] = layers.STAGING_RULES,
    summary_rules: Sequence[Expectation] = layers.SUMMARY_RULES,
    clock: datetime | None = None,
) -> DataFrame:
    """Count checked and failed rows per landing date and rule, within each rule's layer.

    Rows are flagged with the layers they reach instead of being filtered out. The first aggregation evaluates
    the row-level rules while building the daily summary rows, and the second evaluates the summary rules.
    """
    in_base = F.col("is_object")
    in_staging = in_base & passes_drop_rules(base_rules)
    row_checks = [("base", rule, in_base) for rule in base_rules]
    row_checks += [("staging", rule, in_staging) for rule in staging_rules]

    records = with_json_fields(lines, layers.CORE_FIELDS).withColumn(
        "ingested_at", audit_time(clock)
    )
    flagged_records = layers.with_features(
        layers.cast_raw_columns(records)
    ).withColumns(
        {
            "landed_date": utc_date("landed_at"),
            "in_summary": in_staging & passes_drop_rules(staging_rules),
        }
    )
    summary_rows = flagged_records.groupBy(
        "landed_date", "in_summary", *layers.SUMMARY_KEYS
    ).agg(
        F.array(*(F.count_if(in_layer) for _, _, in_layer in row_checks)).alias(
            "checked"
        ),
        F.array(
            *(F.count_if(in_layer & ~rule.holds) for _, rule, in_layer in row_checks)
        ).alias("failed"),
        *layers.summary_aggregates(),
    )

    totals = [
        (layer, rule, F.sum(F.col("checked")[index]), F.sum(F.col("failed")[index]))
        for index, (layer, rule, _) in enumerate(row_checks)
    ]
    in_summary = F.col("in_summary")
    totals += [
        ("final", rule, F.count_if(in_summary), F.count_if(in_summary & ~rule.holds))
        for rule in summary_rules
    ]
    entries = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.lit(layer).alias("layer"),
            F.lit(rule.action).alias("action"),
            checked_count.alias("checked_count"),
            failed_count.alias("failed_count"),
        )
        for layer, rule, checked_count, failed_count in totals
    ]
    daily_results = summary_rows.groupBy("landed_date").agg(
        F.array(*entries).alias("entries")
    )
    return daily_results.select("landed_date", F.inline("entries"))


def detect_schema_drift(lines: DataFrame, schema: DataFrame) -> DataFrame:
    """Report, per landing date, the fields in ``lines`` that are missing from ``schema`` or have an incompatible type."""
    observed_types = (
        explode_field_types(
            lines.select("line_id", utc_date("landed_at").alias("landed_date"), "body")
        )
        .groupBy("landed_date", "field_name", "json_type")
        .agg(F.count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )
    drift = (
        F.when(F.col("json_type") == "null", None)
        .when(F.col("inferred_type").isNull(), "new_field")
        .when(
            ~is_compatible_type(F.col("json_type"), F.col("inferred_type")),
            "type_mismatch",
        )
    )
    return (
        observed_types.join(schema, "field_name", "left")
        .withColumn("drift", drift)
        .filter(F.col("drift").isNotNull())
        .groupBy("landed_date", "field_name", "drift")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.min("first_line_id").alias("first_line_id"),
        )
    )
