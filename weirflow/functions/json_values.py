"""Strict JSON parsing that preserves each value's JSON type.

``from_json`` cannot distinguish ``7`` from ``"7"`` or a null from a missing field, and a single type mismatch
nulls out the whole array. Parsing through ``VARIANT`` avoids these problems.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.functions.evaluation import with_columns_evaluated_once, bind_once

# Keyed by the first three letters of the type names that schema_of_variant returns for parsed JSON.
_JSON_TYPES = {
    "VOI": "null",
    "BOO": "boolean",
    "BIG": "integer",
    "DEC": "number",
    "DOU": "number",
    "STR": "string",
    "ARR": "array",
    "OBJ": "object",
}
_MIN_PARSER_LIMIT = 1000
_STRICT_UNLIMITED_JSON_OPTIONS = {
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
    **dict.fromkeys(("allowSingleQuotes", "allowNonNumericNumbers"), "false"),
}
# Variants are built recursively, so nesting much deeper than this would overflow the executor's stack.
_MAX_VARIANT_DEPTH = 1000
_UP_TO_NEXT_BRACKET = r'(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+")*+[\[\]{}]'


def with_json_object(
    df: DataFrame,
    name: str,
    text: Column,
    schema: str,
    preprocess: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add column ``name`` with ``text`` parsed as ``schema``, or null unless it is exactly one JSON object.

    ``schema`` is a struct or map type; fields that do not match it are nulled individually. ``preprocess``
    optionally transforms the text before parsing.

    The parser ignores anything after the first value. To detect trailing content, the text is wrapped in an
    array with a checksum appended, and accepted only if the second parsed element equals that checksum.
    """
    source = F.col("_text")
    checksum = F.xxhash64(source)
    wrapped = F.concat(
        F.lit("["),
        preprocess(source) if preprocess else source,
        F.lit(","),
        checksum,
        F.lit("]"),
    )
    fast_path_df = with_columns_evaluated_once(
        with_columns_evaluated_once(df, _text=text),
        _first=F.when(_is_utf8(source), F.try_parse_json(wrapped)),
    )
    may_exceed_limits = (F.octet_length(source) > _MIN_PARSER_LIMIT) & _is_utf8(source)
    # Run the rarely needed fallback in a separate step so it does not disable codegen for the surrounding steps.
    fallback = F.when(may_exceed_limits, bind_once(wrapped, _parse_json_fallback))
    parsed_df = with_columns_evaluated_once(
        fast_path_df, _second=F.when(F.col("_first").isNull(), fallback)
    )
    array = F.coalesce("_first", "_second")
    fields = F.when(
        F.try_variant_get(array, "$[1]", "bigint") == checksum,
        F.try_variant_get(array, "$[0]", schema),
    )
    return with_columns_evaluated_once(parsed_df, **{name: fields}).drop(
        "_text", "_first", "_second"
    )


def _parse_json_fallback(array_text: Column) -> Column:
    """Parse a JSON array rejected by the fast parser into a variant; null if it is malformed.

    The fast parser also returns null for very long strings or numbers and very deep nesting. This uses ``from_json``
    with its limits lifted: one pass skips over the text to validate it without recursion, and a second parses it.
    """

    def parse_array(text: Column, element_type: str) -> Column:
        return F.from_json(
            text, f"array<{element_type}>", _STRICT_UNLIMITED_JSON_OPTIONS
        )

    validation = parse_array(
        F.concat(F.lit('[{"skipped":'), array_text, F.lit(',"end":1}]')),
        "struct<end:int>",
    )
    return F.when(
        F.get(validation, 0)["end"] == 1,
        parse_array(_stringify_deep_values(array_text), "variant").cast("variant"),
    )


def _stringify_deep_values(json: Column) -> Column:
    """Rewrite valid JSON so that values nested too deeply for a variant become strings holding their raw text."""

    def scan_token(state: Column, token: Column) -> Column:
        is_opening = F.right(token, F.lit(1)).isin("[", "{").cast("int")
        depth = state["depth"]
        end = state["end"] + F.length(token)
        crosses_limit = depth + is_opening == _MAX_VARIANT_DEPTH + 1
        split_offsets = F.when(
            crosses_limit, F.array_append(state["cuts"], end - is_opening)
        ).otherwise(state["cuts"])
        return F.struct(
            (depth + 2 * is_opening - 1).alias("depth"),
            end.alias("end"),
            split_offsets.alias("cuts"),
        )

    def join_segments(split_offsets: Column) -> Column:
        def render_segment(start: Column, index: Column) -> Column:
            text = json.substr(
                start + 1,
                F.coalesce(F.get(split_offsets, index + 1), F.length(json)) - start,
            )
            return F.when(index % 2 == 0, text).otherwise(
                F.to_json(text.cast("variant"))
            )

        return F.array_join(F.transform(split_offsets, render_segment), "")

    tokens = F.regexp_extract_all(json, F.lit(_UP_TO_NEXT_BRACKET), 0)
    initial_state = F.expr("named_struct('depth', 0, 'end', 0, 'cuts', array(0))")
    return F.aggregate(
        tokens, initial_state, scan_token, lambda state: join_segments(state["cuts"])
    )


def _is_utf8(text: Column) -> Column:
    """Check for valid UTF-8 by round-tripping through a Java string, which is much faster than ``is_valid_utf8``."""
    return F.format_string("%s", text) == text


def get_variant_type_name(value: Column) -> Column:
    """Like ``schema_of_variant``, but return just OBJECT or ARRAY for nested values to avoid a stack overflow."""
    return (
        F.when(value.try_cast("struct<_:int>").isNotNull(), "OBJECT")
        .when(value.try_cast("array<struct<_:int>>").isNotNull(), "ARRAY")
        .otherwise(F.schema_of_variant(value))
    )


def json_type(value: Column) -> Column:
    """Return the JSON type (null, boolean, integer, number, string, array or object); SQL null for a missing field."""
    type_names = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    return type_names[F.substring(get_variant_type_name(value), 1, 3)]


def as_string(value: Column) -> Column:
    """Decode a JSON string; null for any other value."""
    return F.when(get_variant_type_name(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Extract a 64-bit JSON integer (no fraction or exponent); null for any other value."""
    return F.when(get_variant_type_name(value) == "BIGINT", value.try_cast("bigint"))


def as_boolean(value: Column) -> Column:
    """Extract a JSON boolean; null for any other value."""
    return F.when(get_variant_type_name(value) == "BOOLEAN", value.try_cast("boolean"))


def as_identifier(value: Column) -> Column:
    """Extract a JSON string or integer as a string; null for any other value."""
    return F.when(
        get_variant_type_name(value).isin("STRING", "BIGINT"), value.cast("string")
    )
