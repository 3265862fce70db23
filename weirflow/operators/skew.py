"""Detect skewed groups that are too large for one task, and choose split points for them.

The split points come from a sample whose size depends on the cluster's parallelism and not on the data. They
only affect how work is distributed: the results are the same with any split points, or with none.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.functions.evaluation import bind_once
from weirflow.session import get_parallelism
from weirflow.sources.tables import quoted

MIN_SPLIT_ROWS_SETTING = "spark.weirflow.minPieceRows"

_DEFAULT_MIN_SPLIT_ROWS = 20_000
_SPLITS_PER_TASK = 4
_MAX_SPLITS = 16_384
_SAMPLES_PER_SPLIT = 20

SplitPoint = tuple[int, ...]


def group_hash(keys: Sequence[str]) -> Column:
    """Hash a row's grouping keys."""
    return F.xxhash64(*keys) if keys else F.lit(0).cast("bigint")


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row. Maps and variants, which Spark cannot hash, are cast to strings first."""
    unhashable = {
        name for name, dtype in df.dtypes if "map<" in dtype or "variant" in dtype
    }
    columns = {name: F.col(quoted(name)) for name in df.columns}
    return F.xxhash64(
        *(
            column.cast("string") if name in unhashable else column
            for name, column in columns.items()
        )
    )


def find_skew_split_points(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> list[SplitPoint]:
    """Return sorted points ``(group hash, *order_by)`` that divide each skewed group into task-sized splits.

    Groups smaller than one split get no split point, and there are at most about ``_MAX_SPLITS`` points.
    ``df`` is scanned twice, so it should be materialized. The ``order_by`` columns must be non-null integers.
    """
    spark = df.sparkSession
    row_count = df.count()
    num_splits = min(_MAX_SPLITS, _SPLITS_PER_TASK * get_parallelism(spark))
    min_split_rows = int(
        spark.conf.get(MIN_SPLIT_ROWS_SETTING, str(_DEFAULT_MIN_SPLIT_ROWS))
    )
    rows_per_split = max(min_split_rows, math.ceil(row_count / num_splits))
    if row_count <= rows_per_split:
        return []
    step = min(rows_per_split, _SAMPLES_PER_SPLIT)
    sample = (
        df.select(group_hash(keys), *order_by)
        .sample(step / rows_per_split, seed=0)
        .collect()
    )
    groups = groupby(sorted(map(tuple, sample)), key=itemgetter(0))
    return [point for _, points in groups for point in list(points)[step::step]]


def is_hot_key(keys: Sequence[str], split_points: Sequence[SplitPoint]) -> Column:
    """Return whether a row's group appears in ``split_points``."""
    return group_hash(keys).isin(sorted({point[0] for point in split_points}))


def range_number(
    sort_key: Sequence[Column], split_points: Sequence[SplitPoint]
) -> Column:
    """Count the sorted ``split_points`` that are less than or equal to ``sort_key``, using binary search."""
    boundaries = F.from_json(F.lit(json.dumps(split_points)), "array<array<bigint>>")
    strides = F.lit(
        [1 << power for power in range(len(split_points).bit_length(), -1, -1)]
    )

    def binary_search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(boundaries, index + stride - 1) <= target, index + stride
            ).otherwise(index)

        return F.aggregate(strides, F.lit(0), advance)

    return bind_once(
        F.array(*(column.cast("bigint") for column in sort_key)), binary_search
    )
