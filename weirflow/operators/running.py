"""Running count, sum, min and max within ordered groups of any size.

A window function sorts a whole group in one task, so skewed groups are split into consecutive ranges.
Each range gets its own window, whose results are combined with the aggregates of the preceding ranges.
These prefix aggregates form a table of at most two rows per split point.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirflow.operators.skew import (
    group_hash,
    find_skew_split_points,
    is_hot_key,
    range_number,
)
from weirflow.workspace import materialize

_RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding each row, or following it if ``backwards``. Nulls are ignored."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool = True
    backwards: bool = False

    def over(
        self,
        value: Column,
        keys: Sequence[Column | str],
        order_by: Sequence[str],
        inclusive: bool,
    ) -> Column:
        """Return this aggregate of ``value`` as a window expression."""
        ordering = [
            F.desc(name) if self.backwards else F.asc(name) for name in order_by
        ]
        frame_end = Window.currentRow if inclusive else -1
        window = (
            Window.partitionBy(*keys)
            .orderBy(*ordering)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return self.aggregate(value).over(window)


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum, including the current row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Return the count of rows meeting ``condition`` up to and including the current row, or the row number if omitted."""
    return running_sum(
        F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    )


def running_max(value: Column) -> RunningAggregate:
    """Return the cumulative maximum, including the current row."""
    return RunningAggregate(value, F.max, F.greatest)


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum over the preceding rows. Acts as ``lag`` for a struct that starts with the order columns."""
    return RunningAggregate(value, F.max, F.greatest, inclusive=False)


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum over the following rows. Acts as ``lead`` for a struct that starts with the order columns."""
    return RunningAggregate(value, F.min, F.least, inclusive=False, backwards=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *passes: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates per group of ``keys``. Each pass may reference columns added by earlier passes.

    The ``order_by`` columns must be non-null integers that together are unique within a group. The input is
    materialized to a working table first, so select only the columns that are needed downstream.
    """
    materialized = materialize(df, "ordered")
    split_points = find_skew_split_points(materialized, keys, order_by)
    is_split = is_hot_key(keys, split_points) if keys else F.lit(True)
    ranged = materialized.withColumn(
        _RANGE_COLUMN,
        F.when(
            is_split,
            range_number([group_hash(keys), *map(F.col, order_by)], split_points),
        ),
    )
    for aggregates in passes:
        window_columns = {
            name: agg.over(agg.value, [*keys, _RANGE_COLUMN], order_by, agg.inclusive)
            for name, agg in aggregates.items()
        }
        windowed = ranged.withColumns(window_columns)
        ranged = (
            _add_prefix_aggregates(
                windowed, _carried(ranged, keys, aggregates), keys, aggregates
            )
            if split_points
            else windowed
        )
    return ranged.drop(_RANGE_COLUMN)


def _carried(
    ranged: DataFrame, keys: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """For each range of a skewed group, compute the aggregates over all preceding ranges."""
    totals = (
        ranged.filter(F.col(_RANGE_COLUMN).isNotNull())
        .groupBy(*keys, _RANGE_COLUMN)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
    )
    prefix_columns = [
        agg.over(F.col(name), keys, [_RANGE_COLUMN], False).alias(name)
        for name, agg in aggregates.items()
    ]
    return totals.select(
        F.struct(*keys, _RANGE_COLUMN).alias("_piece"),
        F.struct(*prefix_columns).alias("_carried"),
    )


def _add_prefix_aggregates(
    windowed: DataFrame,
    prefixes: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    # The number of split points is capped, which bounds the size of this broadcast.
    joined = windowed.join(
        F.broadcast(prefixes), F.struct(*keys, _RANGE_COLUMN) == F.col("_piece"), "left"
    )
    combined_columns = {
        name: agg.combine(F.col("_carried")[name], F.col(name))
        for name, agg in aggregates.items()
    }
    return joined.withColumns(combined_columns).drop("_piece", "_carried")
