"""Ordered replay of historical data into a streaming job.

A file stream reads files in the order they were written, which need not match the order of their rows.
An order-sensitive job, such as one with a watermark, is therefore backfilled in slices: each slice
covers a range of the ordering column and is released once the previous slice has been processed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from weirflow.operators.skew import range_number
from weirflow.session import get_parallelism
from weirflow.sources.filesystem import SharedPath
from weirflow.sources.tables import Table, estimate_size_bytes
from weirflow.workspace import create_working_folder

WEEK = timedelta(weeks=1)

_FIRST_MONDAY_US = 4 * 86_400_000_000
_SLICE_COLUMN = "replay_slice"
_SLICE_BYTES_PER_TASK = 32 << 20


def estimate_slice_count(df: DataFrame, min_slices: int = 2) -> int:
    """Estimate how many slices to split ``df`` into so that each is a moderate load for the cluster.

    Use only for jobs whose result does not depend on the slice boundaries. Jobs that drop late rows should use
    ``compute_time_boundaries``.
    """
    return max(
        min_slices,
        math.ceil(
            estimate_size_bytes(df)
            / (get_parallelism(df.sparkSession) * _SLICE_BYTES_PER_TASK)
        ),
    )


def compute_quantile_boundaries(
    df: DataFrame, order: str, num_slices: int
) -> list[int]:
    """Return the values of ``order`` that split ``df`` into ``num_slices`` slices of roughly equal row count."""
    quantiles = [index / num_slices for index in range(1, num_slices)]
    boundaries = df.agg(
        F.percentile_approx(_as_integer(df, order), quantiles, 100 * num_slices)
    ).first()[0]
    return boundaries or [0] * len(quantiles)


def compute_time_boundaries(
    df: DataFrame, time_column: str, interval: timedelta
) -> list[int]:
    """Return the start of each non-empty window of length ``interval``, except the first. Weeks start on Monday, UTC."""
    micros = F.unix_micros(time_column)
    window_start = micros - F.pmod(
        micros - _FIRST_MONDAY_US, F.lit(interval // timedelta(microseconds=1))
    )
    return sorted(
        value
        for (value,) in df.select(window_start.alias("start"))
        .dropna()
        .distinct()
        .collect()
    )[1:]


def _as_integer(df: DataFrame, order: str) -> Column:
    return (
        F.unix_micros(order)
        if isinstance(df.schema[order].dataType, TimestampType)
        else F.col(order)
    )


class Replay:
    """A staged copy of ``df``, range-partitioned into slices on the integer or timestamp column ``order``.

    ``cuts`` are the slice boundaries, and nulls come first. The job streams from ``inbox``, which is empty until
    slices are released. Rows are rebalanced by slice before the write, so the file count is roughly the number of
    tasks plus the number of slices rather than their product.
    """

    def __init__(
        self, df: DataFrame, order: str, cuts: Sequence[int] | None = None
    ) -> None:
        cuts = (
            compute_quantile_boundaries(df, order, estimate_slice_count(df))
            if cuts is None
            else cuts
        )
        self.slices = len(cuts) + 1
        folder = create_working_folder(df.sparkSession, "replay")
        self._folder = SharedPath(df.sparkSession, folder)
        self.inbox = Table(df.sparkSession, f"{folder}/released-*", df.schema)
        sliced_df = df.withColumn(
            _SLICE_COLUMN,
            range_number([_as_integer(df, order)], [(boundary,) for boundary in cuts]),
        )
        sliced_df.hint("rebalance", _SLICE_COLUMN).write.partitionBy(
            _SLICE_COLUMN
        ).parquet(f"{folder}/waiting")

    def release(self, index: int) -> None:
        """Move a staged slice into ``inbox``."""
        staged_path = self._folder.child(f"waiting/{_SLICE_COLUMN}={index}")
        if staged_path.has_data():
            staged_path.move_to(self._folder.child(f"released-{index}"))

    def discard(self) -> None:
        """Delete this replay's copy of the data."""
        self._folder.remove()


def release_slices(*replays: Replay) -> Iterator[bool]:
    """Release the next slice of every replay at each step, yielding whether it is the last, then delete the replay data."""
    num_steps = max(replay.slices for replay in replays)
    for index in range(num_steps):
        for replay in replays:
            replay.release(index)
        yield index == num_steps - 1
    for replay in replays:
        replay.discard()
