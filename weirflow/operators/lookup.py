"""Skew-aware lookup joins against a table of any size with one row per key."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.operators.skew import (
    SplitPoint,
    group_hash,
    find_skew_split_points,
    is_hot_key,
    row_hash,
)
from weirflow.sources.tables import estimate_size_bytes

BROADCAST_BYTES_SETTING = "spark.weirflow.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 10 << 20


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is known to be small enough to broadcast."""
    threshold = int(
        rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
    )
    return estimate_size_bytes(rows) <= threshold


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``rows`` if it is within the size threshold; otherwise the join shuffles."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``lookup_df`` to ``rows`` on ``keys``. Rows with a null or unmatched key get nulls.

    A small ``lookup_df`` is broadcast. A large one is shuffled, and the rows of each hot key (including null) are
    salted across as many tasks as they need. Hot keys are detected by sampling ``rows``; if that is a stream
    or expensive to compute, pass a materialized table with the same key distribution as ``keys_like``.
    """
    keys = list(keys)
    columns = [*rows.columns, *(name for name in lookup_df.columns if name not in keys)]
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), keys, "left").select(*columns)
    sample_source = rows if keys_like is None else keys_like
    split_points = (
        [] if sample_source.isStreaming else find_skew_split_points(sample_source, keys)
    )
    joined = (
        _salted_join(rows, lookup_df, keys, split_points)
        if split_points
        else rows.join(lookup_df, keys, "left")
    )
    return joined.select(*columns)


def _salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    split_points: Sequence[SplitPoint],
) -> DataFrame:
    splits_per_key = Counter(point[0] for point in split_points)
    hashes, counts = (
        F.from_json(F.lit(json.dumps(values)), "array<bigint>")
        for values in zip(*splits_per_key.items())
    )
    max_salt = F.when(
        is_hot_key(keys, split_points),
        F.map_from_arrays(hashes, counts)[group_hash(keys)],
    ).otherwise(0)
    # The partition id spreads exact duplicates across salts. Unlike a random number, it is stable across task retries.
    salted = rows.withColumn(
        "_salt",
        F.pmod(F.xxhash64(row_hash(rows), F.spark_partition_id()), max_salt + 1),
    )
    # Cast the join keys, because equal values only hash the same if their types match.
    aligned = lookup_df.withColumns(
        {key: F.col(key).try_cast(rows.schema[key].dataType) for key in keys}
    )
    replicated = aligned.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))
    return salted.join(replicated, [*keys, "_salt"], "left")
