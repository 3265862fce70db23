"""Parsing of numeric strings.

Only decimal notation is accepted. Spark's built-in casts also accept ``NaN``, ``Infinity``, ``1d`` and ``0x1p3``.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_PLAIN_NUMBER_PATTERN = _MANTISSA_PATTERN + r" *\z"
_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?\d+)? *\z"
_MAX_STRING_LENGTH = 2**30


def read_double(text: Column) -> Column:
    """Parse ``text`` as a double; null on invalid input or overflow."""
    value = text.try_cast("double")
    return F.when(
        text.rlike(_NUMBER_PATTERN) & (F.abs(value) <= sys.float_info.max), value
    )


def read_decimal(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Parse ``text`` as a decimal, rounding half away from zero to ``scale``; null on invalid input or overflow."""
    # Handle extreme exponents by magnitude, because a decimal cast would expand all their zeros first.
    magnitude = F.abs(read_double(text))
    bounded = (
        F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text)
        .when(magnitude < 1e-40, "0")
        .when(magnitude < 1e38, text)
    )
    return bounded.try_cast(f"decimal({precision},{scale})")


def read_whole_number(text: Column) -> Column:
    """Parse ``text`` as a bigint, truncating toward zero; null on invalid input or overflow."""
    return read_decimal(text, 38, 19).try_cast("bigint")


def plain_decimal(literal: Column) -> Column:
    """Format a JSON number literal at full precision, without an exponent or trailing fractional zeros.

    Fails the query if the expanded number would exceed the maximum string length.
    """
    exponent = F.regexp_extract(
        F.concat(literal, F.lit("e0")), r"[eE]([+-]?\d+)", 1
    ).try_cast("int")
    digits = F.regexp_replace(literal, r"[eE].*|[-.]", "")
    point_index = F.length(F.regexp_extract(literal, r"\d+", 0)) + exponent
    zero = F.lit("0")
    padded = F.concat(F.repeat(zero, -point_index), digits, F.repeat(zero, exponent))
    int_part, frac_part = F.left(padded, point_index), F.substr(
        padded, F.greatest(point_index, F.lit(0)) + 1
    )
    int_part, frac_part = (
        F.nullif(part, F.lit(""))
        for part in (F.ltrim(int_part, zero), F.rtrim(frac_part, zero))
    )
    sign = F.regexp_extract(literal, "^-?", 0)
    unsigned = F.concat_ws(".", F.coalesce(int_part, zero), frac_part)
    return (
        F.when(~digits.rlike("[1-9]"), zero)
        .when(
            exponent.between(-_MAX_STRING_LENGTH, _MAX_STRING_LENGTH),
            F.concat(sign, unsigned),
        )
        .otherwise(
            F.raise_error(F.concat(F.lit("Too many digits to spell out: "), literal))
        )
    )


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without the precision loss of floating-point division."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))
