"""Deduplication by key. Duplicates are aggregated map-side, so a hot key shuffles only one row per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.sources.tables import quoted


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Null keys form their own group. ``count_as`` names an optional extra column holding the group's row count.
    """
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    count_cols = [count_as] if count_as else []
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest"),
        *(F.count("*").alias(name) for name in count_cols),
    )
    return latest_df.select(*keys, "_latest.*", *count_cols).select(
        *map(quoted, df.columns), *count_cols
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    Unlike ``dropDuplicates``, which shuffles every duplicate, this aggregation shuffles one copy per
    task. In a stream, ``current_timestamp`` is the micro-batch timestamp and stays the same on replay.
    """
    flagged_df = (
        stream_df.withColumn("_seen", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_seen") == F.max("_seen")).alias("_is_new"))
    )
    return flagged_df.filter("_is_new").drop("_is_new")
