"""Interval joins: match rows by key within a time range.

Every operator here partitions by key *and* time bucket, so a hot key is distributed across its whole history,
and a row is compared only with rows that are close in time. A left row is assigned to the bucket of its
timestamp; a right row is replicated to the one or two buckets whose left rows it can match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weirflow.functions.numbers import floor_divide
from weirflow.functions.times import MICROS_PER_SECOND, get_period_index
from weirflow.operators.skew import row_hash


@dataclass(frozen=True)
class Interval:
    """An interval join condition: rows match if they share a ``key`` and their times are within the bounds.

    ``right_time`` may range from ``before`` seconds before ``left_time`` to ``after`` seconds after it.
    Both bounds are inclusive, and null keys and times never match.
    """

    key: str
    left_time: str
    right_time: str
    before: int
    after: int

    def __post_init__(self) -> None:
        if self.before < 0 or self.after < 0:
            raise ValueError("The bounds of an interval cannot be negative.")

    @property
    def seconds(self) -> int:
        """The length of the interval."""
        return self.before + self.after

    @property
    def cell_seconds(self) -> int:
        """The width of a time bucket. At twice the interval length, half of the right rows need a second bucket."""
        return max(1, 2 * self.seconds)


def interval_join(
    left: DataFrame, right: DataFrame, on: Interval, how: str = "left"
) -> DataFrame:
    """Return one row per matching pair, with all left columns and all right columns except the join key.

    The inputs may be streams with watermarks. The result then has the left time as its only event
    time, so it can be the left side of another interval join.
    """
    left_time = F.col(on.left_time)
    right_time = F.col(on.right_time)
    join_condition = (
        (F.col(on.key) == F.col("_key"))
        & (F.col("_left_cell") == F.col("_cell"))
        & (right_time >= left_time - F.expr(f"INTERVAL {on.before} SECONDS"))
        & (right_time <= left_time + F.expr(f"INTERVAL {on.after} SECONDS"))
    )
    bucketed = left.withColumn(
        "_left_cell", get_period_index(left_time, on.cell_seconds)
    )
    joined = bucketed.join(
        _explode_to_time_buckets(right, on), join_condition, how
    ).drop("_left_cell", "_key", "_cell")
    return joined.withColumn(
        on.right_time, F.timestamp_micros(F.unix_micros(right_time))
    )


def count_matches(
    left: DataFrame, right: DataFrame, intervals: Mapping[str, Interval]
) -> DataFrame:
    """Add a count of matching right rows for each named interval, without generating the joined pairs.

    The intervals must differ only in their bounds. Each count is the difference of two running totals.
    """
    widest = replace(
        next(iter(intervals.values())),
        before=max(on.before for on in intervals.values()),
        after=max(on.after for on in intervals.values()),
    )

    def cumulative_count(offset_micros: int) -> Column:
        return F.coalesce(
            F.sum("_summary").over(_cumulative_window(offset_micros)), F.lit(0)
        )

    counts = {
        name: cumulative_count(on.after * MICROS_PER_SECOND)
        - cumulative_count(-on.before * MICROS_PER_SECOND - 1)
        for name, on in intervals.items()
    }
    timeline = _build_timeline(left, right, widest, F.count("*"))
    return (
        timeline.withColumns(counts).filter("_is_left").select(*left.columns, *counts)
    )


def join_latest_match(
    left: DataFrame, right: DataFrame, on: Interval, columns: Sequence[str]
) -> DataFrame:
    """Add the time and ``columns`` of each left row's latest match, without generating the joined pairs.

    Ties on time are broken by the greatest ``columns``, with nulls lowest. Unmatched rows get nulls.
    """
    fields = [on.right_time, *columns]
    timeline = _build_timeline(left, right, on, F.max(F.struct(*fields)))
    with_latest = timeline.withColumn(
        "_latest",
        F.max("_summary").over(_cumulative_window(on.after * MICROS_PER_SECOND)),
    )
    latest = F.col("_latest")
    in_interval = (
        F.unix_micros(latest[on.right_time])
        >= F.col("_at") - on.before * MICROS_PER_SECOND
    )
    match_columns = [F.when(in_interval, latest[name]).alias(name) for name in fields]
    return with_latest.filter("_is_left").select(*left.columns, *match_columns)


def prune_redundant_rows(
    right: DataFrame, on: Interval, by: Sequence[str]
) -> DataFrame:
    """Reduce ``right`` to a subset that matches the same left rows for each value of ``by``.

    An interval cannot lie strictly inside a period of the same length, so if it contains any row of such
    a period, it contains the period's first or last row.
    """
    period = floor_divide(
        F.unix_micros(on.right_time), max(1, on.seconds * MICROS_PER_SECOND)
    )
    boundary_times = F.array_distinct(
        F.array(F.min(on.right_time), F.max(on.right_time))
    )
    periods = right.groupBy(on.key, *by, period.alias("_period")).agg(
        boundary_times.alias("_ends")
    )
    return periods.select(on.key, *by, F.explode("_ends").alias(on.right_time))


def _explode_to_time_buckets(right: DataFrame, on: Interval) -> DataFrame:
    """Replicate each right row to every time bucket (``_cell``) it can match, with the join key as ``_key``.

    The generator emits the key so that the join's null filter is not pushed down below it. Otherwise,
    rows with a null key would be dropped before the watermark, which they should advance like any other row.
    """
    time_micros = F.unix_micros(on.right_time)
    bucket_micros = on.cell_seconds * MICROS_PER_SECOND
    first = floor_divide(time_micros - on.after * MICROS_PER_SECOND, bucket_micros)
    last = floor_divide(time_micros + on.before * MICROS_PER_SECOND, bucket_micros)
    bucket_keys = [
        F.struct(F.col(on.key).alias("_key"), bucket.alias("_cell"))
        for bucket in (first, F.nullif(last, first))
    ]
    bucketed = right.select("*", F.inline(F.array(*bucket_keys))).drop(on.key)
    return bucketed.filter(F.col("_key").isNotNull() & F.col("_cell").isNotNull())


def _build_timeline(
    left: DataFrame, right: DataFrame, on: Interval, agg_expr: Column
) -> DataFrame:
    """Union the left rows with the right rows aggregated into one ``_summary`` per key and timestamp."""
    aggregated = right.groupBy(on.key, on.right_time).agg(agg_expr.alias("_summary"))
    bucketed_right = _explode_to_time_buckets(aggregated, on).select(
        "_key",
        "_cell",
        F.unix_micros(on.right_time).alias("_at"),
        "_summary",
        F.lit(False).alias("_is_left"),
    )
    can_match = F.col(on.key).isNotNull() & F.col(on.left_time).isNotNull()
    salt = row_hash(left)
    bucketed_left = left.withColumns(
        {
            "_key": F.when(can_match, F.col(on.key)),
            "_cell": F.when(
                can_match, get_period_index(on.left_time, on.cell_seconds)
            ).otherwise(salt),
            "_at": F.unix_micros(on.left_time),
            "_is_left": F.lit(True),
        }
    )
    return bucketed_left.unionByName(bucketed_right, allowMissingColumns=True)


def _cumulative_window(offset_micros: int) -> WindowSpec:
    """Return a window with an expanding frame, which Spark evaluates in one pass over the bucket."""
    return (
        Window.partitionBy("_key", "_cell")
        .orderBy("_at")
        .rangeBetween(Window.unboundedPreceding, offset_micros)
    )
