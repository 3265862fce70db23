"""Parse the JSON envelope in an event's payload.

An envelope contains ``action``, ``schema`` and ``table`` fields, plus three arrays of ``{name, type, value}``
entries: ``columns`` (the new values), ``identity`` (the old key) and ``pk`` (the primary key column names).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.functions.json_values import as_string, with_json_object
from weirflow.functions.log_positions import lsn_text, read_lsn
from weirflow.functions.times import read_time
from weirflow.plans.cdc.frames import EVENT_KEY

CHANGE_KINDS = {"I": "insert", "U": "update", "D": "delete"}
UNKNOWN_TABLE = "unknown.unknown"

# Fields required by ``table_name`` and ``change_kind``.
HEADER_SCHEMA = "action: string, schema: variant, table: variant"

_STRING_FIELDS = ("lsn", "timestamp", "schema", "table")
_VALIDATION_SCHEMA = """
    action: variant, lsn: variant, timestamp: variant, schema: variant, table: variant,
    columns: array<struct<name: string>>, identity: array<struct<name: string>>, pk: array<struct<name: string>>
"""


def with_envelope(
    events: DataFrame,
    fields_ddl: str,
    rewrite: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Parse the fields in ``fields_ddl`` into an ``envelope`` struct; null if the payload is not a JSON object."""
    return with_json_object(
        events,
        "envelope",
        F.col("payload").cast("string"),
        f"struct<{fields_ddl}>",
        rewrite,
    )


def table_name() -> Column:
    """Return the envelope's ``schema.table``, using ``unknown`` for a missing or non-string part."""
    parts = (
        F.coalesce(as_string(F.col("envelope")[field]), F.lit("unknown"))
        for field in ("schema", "table")
    )
    return F.concat_ws(".", *parts)


def change_kind() -> Column:
    """Map the action to insert, update or delete; null for other actions, such as truncate or message."""
    kind_by_action = F.map_from_arrays(
        F.lit(list(CHANGE_KINDS)), F.lit(list(CHANGE_KINDS.values()))
    )
    return kind_by_action[F.col("envelope.action").cast("string")]


def filter_by_tables(events: DataFrame, tables: Sequence[str] | None) -> DataFrame:
    """Filter events by ``schema.table``, regardless of action. Return all events if ``tables`` is ``None``."""
    if tables is None:
        return events
    return (
        with_envelope(events, "schema: variant, table: variant")
        .filter(table_name().isin([*tables]))
        .drop("envelope")
    )


def extract_changes(
    events: DataFrame, tables: Sequence[str] | None = None
) -> DataFrame:
    """Return inserts, updates and deletes with ``table_name`` and ``change_kind``, optionally filtered by table."""
    parsed = with_envelope(events, HEADER_SCHEMA)
    enriched = parsed.withColumns(
        {"table_name": table_name(), "change_kind": change_kind()}
    ).drop("envelope")
    changes = enriched.filter(F.col("change_kind").isNotNull())
    return (
        changes if tables is None else changes.filter(F.col("table_name").isin(*tables))
    )


def parse(events: DataFrame) -> DataFrame:
    """Parse envelope fields into columns. A field of the wrong type becomes null without affecting the others."""
    envelope = F.col("envelope")
    return with_envelope(events, _VALIDATION_SCHEMA).select(
        *EVENT_KEY,
        envelope.isNotNull().alias("is_envelope"),
        as_string(envelope["action"]).alias("action"),
        as_string(envelope["schema"]).alias("source_schema"),
        as_string(envelope["table"]).alias("source_table"),
        as_string(envelope["lsn"]).alias("envelope_lsn"),
        read_time(envelope["timestamp"].cast("string")).alias("committed_at"),
        F.array_size(envelope["columns"]).alias("column_count"),
        F.array_size(envelope["identity"]).alias("identity_count"),
        F.array_size(envelope["pk"]).alias("pk_count"),
    )


def find_violations(events: DataFrame) -> DataFrame:
    """Return one row per event and violated envelope rule. Rules are named after the field they validate."""
    envelope = F.col("envelope")
    kind = F.coalesce(change_kind(), F.lit("other"))

    def is_empty(field: str) -> Column:
        return F.coalesce(F.array_size(envelope[field]), F.lit(0)) == 0

    checks = {
        "action": kind == "other",
        **{field: as_string(envelope[field]).isNull() for field in _STRING_FIELDS},
        "pk": is_empty("pk"),
        "columns": kind.isin("insert", "update") & is_empty("columns"),
        "identity": kind.isin("update", "delete") & is_empty("identity"),
    }
    violations = F.array(
        *(F.when(is_violated, rule) for rule, is_violated in checks.items())
    )
    rule_name = F.explode(
        F.when(envelope.isNull(), F.lit(["not_object"])).otherwise(violations)
    ).alias("rule_name")
    return (
        with_envelope(events, _VALIDATION_SCHEMA)
        .select(*EVENT_KEY, rule_name)
        .filter(F.col("rule_name").isNotNull())
    )


def extract_log_positions(events: DataFrame) -> DataFrame:
    """Return the frame and envelope LSNs, each as a sortable integer and as canonical text."""
    parsed = with_envelope(events, "lsn: string").withColumn(
        "envelope_lsn", read_lsn(F.col("envelope.lsn"))
    )
    return parsed.select(
        *EVENT_KEY,
        "lsn",
        lsn_text(F.col("lsn")).alias("lsn_text"),
        "envelope_lsn",
        lsn_text(F.col("envelope_lsn")).alias("envelope_lsn_text"),
    )


def extract_commit_times(events: DataFrame) -> DataFrame:
    """Return ``committed_at`` for each change whose envelope has a parseable timestamp."""
    parsed = with_envelope(events, "action: string, timestamp: string").filter(
        change_kind().isNotNull()
    )
    return parsed.select(
        *EVENT_KEY, read_time(F.col("envelope.timestamp")).alias("committed_at")
    ).dropna()
