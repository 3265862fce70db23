"""Distributed prefix sums in hash order, within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirflow.llm.columns import hash_to_unit_interval
from weirflow.operators.lookup import broadcast_if_small
from weirflow.workspace import materialize


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_col: str,
    group_size_col: str,
    order_cols: Sequence[str],
    value: Column,
) -> DataFrame:
    """Add ``total_before``: the sum of ``value`` over preceding rows per ``group_col``, ordered by ``order_cols``.

    The first of ``order_cols`` must be a 64-bit hash, so its range can be split evenly without sampling the data.
    A group of n rows, with n read from ``group_size_col``, is summed in about sqrt(n) blocks of sqrt(n) rows.
    """
    bucketed_df = df.withColumn(
        "_block",
        F.floor(
            hash_to_unit_interval(F.col(order_cols[0])) * F.ceil(F.sqrt(group_size_col))
        ),
    )
    totals_df = bucketed_df.groupBy(group_col, "_block").agg(
        F.sum(value).alias("_total")
    )
    offsets_df = totals_df.select(
        group_col,
        "_block",
        _exclusive_prefix_sum(F.col("_total"), [group_col], ["_block"]).alias(
            "_carried"
        ),
    )
    joined_df = bucketed_df.join(
        broadcast_if_small(materialize(offsets_df, "block-totals")),
        [group_col, "_block"],
    )
    prefix_sum = F.col("_carried") + _exclusive_prefix_sum(
        value, [group_col, "_block"], order_cols
    )
    return joined_df.withColumn("total_before", prefix_sum).drop("_block", "_carried")


def _exclusive_prefix_sum(
    value: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(window) - value
