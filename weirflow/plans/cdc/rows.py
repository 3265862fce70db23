"""Extract source row values, primary keys and key changes from CDC envelopes.

The *row image* maps column names to values. It merges ``identity`` followed by ``columns``, keeping the last
entry for each name. It is built with array operations within a single event, so it needs no shuffle.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.functions.evaluation import with_columns_evaluated_once, bind_once
from weirflow.functions.json_values import as_string, json_type, get_variant_type_name
from weirflow.functions.numbers import plain_decimal
from weirflow.plans.cdc import envelopes
from weirflow.plans.cdc.frames import EVENT_KEY

SOURCE_ROW_KEY = ["slot", "table_name", "row_key"]

# The JSON parser reads numbers with an exponent or more than 38 digits as doubles, losing precision. Before
# parsing, each is wrapped as a string in an object whose field name is random to avoid collisions with payloads.
_INEXACT_NUMBER_PATTERN = r'"value"\s*:\s*(?=-?(?:[\d.]{39}|[\d.]++[eE]))(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)'
_WRAPPER = f"number_{uuid.uuid4().hex}"
_WRAPPER_START = f'{{"{_WRAPPER}":"'


def _wrap_numbers(text: Column) -> Column:
    return F.regexp_replace(
        text, _INEXACT_NUMBER_PATTERN, f'"value":{_WRAPPER_START}$1"}}'
    )


def _unwrap_numbers(json_text: Column) -> Column:
    return F.regexp_replace(json_text, re.escape(_WRAPPER_START) + r'([^"]*)"\}', "$1")


def with_entries(
    events: DataFrame, predicate: Column | None = None, with_types: bool = False
) -> DataFrame:
    """Add ``table_name``, ``change_kind`` and this module's helper columns, optionally filtering by ``predicate``.

    ``pk`` holds the primary key entries in order. ``entries`` holds ``identity`` plus ``columns``, reversed
    so that the first match for a name takes precedence. ``entry_names`` holds null for invalid entries:
    those without a string name or without a ``value`` field. An explicit JSON null counts as a value.
    """
    entry_schema = "name: variant, value: variant" + (
        ", type: string" if with_types else ""
    )
    array_fields = ", ".join(
        f"{name}: array<struct<{entry_schema}>>"
        for name in ("pk", "identity", "columns")
    )
    parsed = envelopes.with_envelope(
        events, f"{envelopes.HEADER_SCHEMA}, {array_fields}", _wrap_numbers
    )
    with_metadata = parsed.withColumns(
        {"table_name": envelopes.table_name(), "change_kind": envelopes.change_kind()}
    )
    pk, identity, columns = (
        F.coalesce(F.col("envelope")[name], F.array())
        for name in ("pk", "identity", "columns")
    )
    key_entries = F.transform(
        pk, lambda entry: entry.withField("name", as_string(entry["name"]))
    )
    entries = F.reverse(F.concat(identity, columns))
    return with_columns_evaluated_once(
        with_metadata if predicate is None else with_metadata.filter(predicate),
        pk=F.filter(key_entries, lambda entry: entry["name"].isNotNull()),
        entries=entries,
        entry_names=F.transform(
            entries,
            lambda entry: F.when(entry["value"].isNotNull(), as_string(entry["name"])),
        ),
        new_entries=F.array_size(columns),
    ).drop("envelope")


def _place(name: Column) -> Column:
    return (F.array_position("entry_names", name) - 1).cast("int")


def image_entry(name: Column) -> Column:
    """Return the row image entry for a column name, or null if absent."""
    return F.get("entries", _place(name))


def _identity_entry(name: Column) -> Column:
    """Return the entry for a column name from ``identity`` only, or null if absent."""
    entries, names = (
        F.slice(array_col, F.col("new_entries") + 1, F.size(array_col))
        for array_col in ("entries", "entry_names")
    )
    return F.get(entries, (F.array_position(names, name) - 1).cast("int"))


def image_names() -> Column:
    """Return the sorted column names of the row image."""
    return F.sort_array(F.array_except("entry_names", F.array(F.lit(None))))


def value_text(value: Column) -> Column:
    """Format a value: strings unchanged, numbers as plain decimals, booleans as True/False, nested values as JSON."""
    is_not_string = get_variant_type_name(value) != "STRING"

    def normalize_text(text: Column) -> Column:
        numeric_literal = F.split_part(text, F.lit('"'), F.lit(4))
        return (
            F.when(
                text.isin("true", "false") & is_not_string,
                F.translate(text, "tf", "TF"),
            )
            .when(
                text.startswith(_WRAPPER_START),
                bind_once(numeric_literal, plain_decimal),
            )
            .when(text.contains(_WRAPPER), _unwrap_numbers(text))
            .otherwise(text)
        )

    return bind_once(value.cast("string"), normalize_text)


def number_literal(value: Column) -> Column:
    """Return an entry's value as text if it is a JSON number, otherwise null."""
    is_plain_number = json_type(value).isin("integer", "number")
    return F.when(is_plain_number, value.cast("string")).otherwise(
        F.try_variant_get(value, f"$.{_WRAPPER}", "string")
    )


def image_text(name: Column) -> Column:
    """Return the row image value for a column name, as text."""
    return value_text(image_entry(name)["value"])


def image_cells() -> Column:
    """Return the row image as an array of structs with ``name`` and ``text`` fields."""
    return F.transform(
        image_names(),
        lambda name: F.struct(name.alias("name"), image_text(name).alias("text")),
    )


def row_text() -> Column:
    """Serialize the row image as ``name=value`` pairs joined by ``|``; a null value yields only the name."""
    return F.array_join(
        F.transform(
            image_names(), lambda name: F.concat_ws("=", name, image_text(name))
        ),
        "|",
    )


def key_part(name: Column, value: Column) -> Column:
    """Format a key column as ``name=value``, or return null if it has no value."""
    return F.concat(name, F.lit("="), value_text(value))


def extract_keyed_changes(
    events: DataFrame, table_name: str | None = None, with_types: bool = False
) -> DataFrame:
    """Return changes with a complete primary key, adding ``row_key`` and optionally filtering to one table.

    ``moved_from`` is the previous key if an update changed the primary key, and null otherwise.
    """
    predicate = F.col("change_kind").isNotNull()
    if table_name is not None:
        predicate &= F.col("table_name") == table_name
    keyed = with_columns_evaluated_once(
        with_entries(events, predicate, with_types),
        row_key=_build_row_key(image_entry),
        moved_from=F.when(
            F.col("change_kind") == "update", _build_row_key(_identity_entry)
        ),
    )
    return keyed.filter(F.col("row_key").isNotNull()).withColumn(
        "moved_from", F.nullif("moved_from", "row_key")
    )


def _build_row_key(get_entry: Callable[[Column], Column]) -> Column:
    # Nulls sort first, so the first sorted element is non-null only if the array is non-empty and has no nulls.
    return bind_once(
        F.transform("pk.name", lambda name: key_part(name, get_entry(name)["value"])),
        lambda parts: F.when(
            F.get(F.sort_array(parts), 0).isNotNull(), F.concat_ws("|", parts)
        ),
    )


def unfold(events: DataFrame) -> DataFrame:
    """Explode each event's row image into one row per column, recording which array each value came from."""

    def build_column_struct(name: Column) -> Column:
        source = F.when(_place(name) < F.col("new_entries"), "columns").otherwise(
            "identity"
        )
        return F.struct(
            name.alias("column_name"),
            image_text(name).alias("column_value"),
            source.alias("taken_from"),
        )

    return with_entries(events).select(
        *EVENT_KEY,
        "table_name",
        F.inline(F.transform(image_names(), build_column_struct)),
    )


def profile_columns(events: DataFrame) -> DataFrame:
    """Compute value and null counts, max string size and first/last seen times per table, column and declared type."""
    changes = with_entries(events, F.col("change_kind").isNotNull(), with_types=True)
    exploded = changes.select(
        "table_name", "arrival_ts", F.inline(F.transform(image_names(), image_entry))
    )
    group_columns = [
        F.col("name").cast("string").alias("column_name"),
        F.col("type").alias("declared_type"),
    ]
    return exploded.groupBy("table_name", *group_columns).agg(
        F.count("*").alias("value_count"),
        F.count_if(F.is_variant_null("value")).alias("null_count"),
        F.max(F.octet_length(as_string(F.col("value"))))
        .cast("bigint")
        .alias("longest_string_bytes"),
        F.min("arrival_ts").alias("first_seen"),
        F.max("arrival_ts").alias("last_seen"),
    )
