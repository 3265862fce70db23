"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]+"

_INPUT_ROW = "_input_row"


def words_of(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace. Null text yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _WHITESPACE_PATTERN), "")


def pack_input_row(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Select ``cols`` and pack the input row into a struct to avoid name collisions with intermediate columns."""
    return df.select(F.struct("*").alias(_INPUT_ROW), *cols)


def restore_input_row(df: DataFrame, *output_cols: str) -> DataFrame:
    """Unpack the input row and add ``output_cols``, replacing any input columns of the same name."""
    merged = reduce(
        lambda row, name: row.withField(name, F.col(name)),
        output_cols,
        F.col(_INPUT_ROW),
    )
    return df.select(merged.alias(_INPUT_ROW)).select(f"{_INPUT_ROW}.*")


def hash_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample at most ``max_rows`` rows, selected and ordered by a hash of ``key_cols`` regardless of partitioning.

    Rows are prefiltered by hash, so the final sort handles about ``max_rows`` rows for any number of tasks.
    """
    fraction = min(1.0, 1.25 * max_rows / max(df.count(), 1))
    key_hash = F.xxhash64(*key_cols)
    return (
        df.filter(hash_to_unit_interval(key_hash) <= fraction)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to [0, 1], preserving order."""
    return hash_value / float(1 << 64) + 0.5
