"""DuckDB equivalents of this package's value parsers, used by the plans' ``sql`` modules.

They reimplement the same rules in a second engine so that tests can compare the results.
"""

from __future__ import annotations

_NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d(:\d\d)?)?)?"


def number(text: str, sql_type: str = "DOUBLE") -> str:
    """Parse ``text`` as a number of ``sql_type``; null if invalid."""
    value = f"TRY_CAST(trim({text}) AS {sql_type})"
    return f"(CASE WHEN regexp_full_match({text}, '{_NUMBER_PATTERN}') AND isfinite({value}) THEN {value} END)"


def parse_timestamp(text: str) -> str:
    """Parse ``text`` as a UTC timestamp; null if invalid. The connection's time zone must be UTC."""
    return f"(CASE WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}') THEN TRY_CAST({text} AS TIMESTAMPTZ) END)"


def parse_json_object(text: str) -> str:
    """Return ``text`` if it is a JSON object, otherwise null."""
    return f"(CASE WHEN TRY(json_type({text})) = 'OBJECT' THEN {text} END)"


def extract_json_field(document: str, path: str, *json_types: str) -> str:
    """Extract a field as text; null if it is missing, null, or not one of ``json_types`` (when given)."""
    text = f"json_extract_string({document}, '$.{path}')"
    if not json_types:
        return text
    return f"(CASE WHEN json_type({document}, '$.{path}') IN {list(json_types)} THEN {text} END)"


def extract_json_string(document: str, path: str) -> str:
    """Extract a JSON string field; null for any other value."""
    return extract_json_field(document, path, "VARCHAR")


def extract_json_integer(document: str, path: str) -> str:
    """Extract a 64-bit JSON integer field; null for any other value."""
    return (
        f"TRY_CAST({extract_json_field(document, path, 'BIGINT', 'UBIGINT')} AS BIGINT)"
    )


def parse_lsn(text: str) -> str:
    """Parse an LSN string into an integer; null if invalid."""
    digits = f"lpad(split_part({text}, '/', 1), 8, '0') || lpad(split_part({text}, '/', 2), 8, '0')"
    is_lsn = f"regexp_full_match({text}, '[0-9A-Fa-f]{{1,8}}/[0-9A-Fa-f]{{1,8}}')"
    return f"(CASE WHEN {is_lsn} THEN unhex({digits})::BIT::BIGINT END)"


def format_lsn(value: str) -> str:
    """Format an integer as an LSN string."""
    return f"(hex(({value} >> 32) & 4294967295) || '/' || hex({value} & 4294967295))"
