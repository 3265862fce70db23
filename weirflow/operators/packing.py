"""Greedy, in-order packing of records into batches limited by count, bytes and delay.

Each batch boundary depends on the previous one, but a group can still be packed in parallel. A batch holds at
most ``max_records`` records, so the first batch in a block of a group starts at one of that many offsets.
Every block computes a transition table mapping each start offset to the next block's start offset. A short
sequential scan of these transitions resolves the actual offsets, and the blocks are then packed independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.functions.numbers import floor_divide
from weirflow.operators.running import running_count, with_running_aggregates

_TRANSITION_SCHEMA = (
    "group string, block bigint, next_offset array<int>, batches array<int>"
)
_BLOCK_START_SCHEMA = "group string, block bigint, offset bigint, batches_before bigint"
_BATCH_SCHEMA = "group string, batch_no bigint, first bigint, last bigint, record_count bigint, batch_bytes bigint"


@dataclass(frozen=True)
class BatchLimits:
    """Per-batch limits. The first record is accepted regardless of size, and later ones while all limits hold.

    A record that arrives ``max_delay_ms`` or more after the batch's first record starts the next batch.
    """

    max_records: int = 200
    max_bytes: int = 900_000
    max_delay_ms: int | None = 10

    def __post_init__(self) -> None:
        if not 1 <= self.max_records <= 500:
            raise ValueError("max_records must be from 1 to 500.")
        if not 1 <= self.max_bytes <= 1_000_000:
            raise ValueError("max_bytes must be from 1 to 1000000.")
        if self.max_delay_ms is not None and self.max_delay_ms < 1:
            raise ValueError("max_delay_ms must be positive.")

    def ends(self, sizes: np.ndarray, arrivals_us: np.ndarray) -> np.ndarray:
        """Return, for each record, the exclusive end index of a batch starting at that record."""
        starts = np.arange(len(sizes))
        cumulative_bytes = np.cumsum(sizes)
        ends = np.searchsorted(
            cumulative_bytes, cumulative_bytes - sizes + self.max_bytes, side="right"
        )
        ends = np.clip(ends, starts + 1, starts + self.max_records)
        if self.max_delay_ms is not None:
            # Arrival times may be out of order, so check every offset in the batches long enough to include it.
            deadlines = arrivals_us + self.max_delay_ms * 1000
            for offset in range(1, self.max_records):
                starts = starts[starts + offset < ends[starts]]
                timed_out = starts[arrivals_us[starts + offset] >= deadlines[starts]]
                ends[timed_out] = timed_out + offset
        return ends


def batch_spans(ends: np.ndarray, start: int, stop: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for consecutive batches, from the one at ``start`` to the last that starts before ``stop``."""
    end_indices = ends.tolist()
    while start < stop:
        yield start, end_indices[start]
        start = end_indices[start]


def pack_batches(
    records: DataFrame,
    group_col: str,
    order_col: str,
    size_col: str,
    arrival_col: str,
    limits: BatchLimits = BatchLimits(),
    block_rows: int = 65_536,
) -> DataFrame:
    """Return one row per batch, grouping by the string ``group_col`` and ordering by the unique integer ``order_col``.

    The output columns are the group, ``batch_no``, ``first_<order_col>``, ``last_<order_col>``, ``record_count`` and
    ``batch_bytes``. No task holds more than ``block_rows`` records plus one batch at a time.
    """
    if block_rows < limits.max_records:
        raise ValueError("block_rows must be at least max_records.")
    projected = records.select(
        F.col(group_col).alias("group"),
        F.col(order_col).cast("bigint").alias("order"),
        F.col(size_col).cast("bigint").alias("size"),
        F.unix_micros(arrival_col).alias("arrival"),
    )
    packer = _BlockPacker(limits, block_rows)
    blocks = _split_into_blocks(projected, block_rows, limits.max_records).groupBy(
        "group", "block"
    )
    block_starts = (
        blocks.applyInArrow(lambda block: packer.handovers(block), _TRANSITION_SCHEMA)
        .repartition("group")
        .sortWithinPartitions("group", "block")
        .mapInArrow(_resolve_block_starts, _BLOCK_START_SCHEMA)
    )
    batches = blocks.cogroup(block_starts.groupBy("group", "block")).applyInArrow(
        lambda block, block_start: packer.batches(block, block_start), _BATCH_SCHEMA
    )
    return batches.withColumnsRenamed(
        {"group": group_col, "first": f"first_{order_col}", "last": f"last_{order_col}"}
    )


def _split_into_blocks(records: DataFrame, block_rows: int, overlap: int) -> DataFrame:
    """Split each group into blocks. Each block overlaps the start of the next, so it can complete its last batch."""
    numbered = with_running_aggregates(
        records, ["group"], ["order"], {"number": running_count()}
    )
    index = F.col("number") - 1
    first_block = floor_divide(F.greatest(index - overlap, F.lit(0)), block_rows)
    return numbered.withColumn(
        "block", F.explode(F.sequence(first_block, floor_divide(index, block_rows)))
    ).drop("number")


@dataclass(frozen=True)
class _BlockPacker:
    limits: BatchLimits
    block_rows: int

    def handovers(self, block: pa.Table) -> pa.Table:
        """Return the block's batch count and the next block's start offset for each possible start offset."""
        _, ends, owned_row_count = self._layout(block)
        positions = np.arange(self.limits.max_records)
        batch_counts = np.zeros_like(positions)
        while (in_block := positions < owned_row_count).any():
            if positions.min() == positions.max():
                # All start offsets have converged, so the remaining batches only need to be computed once.
                remaining_spans = list(batch_spans(ends, positions[0], owned_row_count))
                positions[:], batch_counts = remaining_spans[-1][1], batch_counts + len(
                    remaining_spans
                )
                break
            positions[in_block] = ends[positions[in_block]]
            batch_counts += in_block
        list_type = pa.list_(pa.int32())
        return (
            block.select(["group", "block"])
            .slice(0, 1)
            .append_column(
                "next_offset", pa.array([positions - owned_row_count], list_type)
            )
            .append_column("batches", pa.array([batch_counts], list_type))
        )

    def batches(self, block: pa.Table, block_start: pa.Table) -> pa.Table:
        """Return the batches that start in the block, given its resolved start offset."""
        ordered, ends, owned_row_count = self._layout(block)
        spans = list(
            batch_spans(ends, block_start["offset"][0].as_py(), owned_row_count)
        )
        starts, stops = np.array(spans, dtype=np.int64).reshape(-1, 2).T
        cumulative_bytes = np.concatenate([[0], np.cumsum(ordered["size"].to_numpy())])
        return pa.table(
            {
                "group": ordered["group"].take(starts),
                "batch_no": block_start["batches_before"][0].as_py()
                + 1
                + np.arange(len(starts)),
                "first": ordered["order"].take(starts),
                "last": ordered["order"].take(stops - 1),
                "record_count": stops - starts,
                "batch_bytes": cumulative_bytes[stops] - cumulative_bytes[starts],
            }
        )

    def _layout(self, block: pa.Table) -> tuple[pa.Table, np.ndarray, int]:
        ordered = block.sort_by("order")
        ends = self.limits.ends(
            ordered["size"].to_numpy(), ordered["arrival"].to_numpy()
        )
        return ordered, ends, min(self.block_rows, ordered.num_rows)


def _resolve_block_starts(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan the transitions, sorted by group and block, to resolve each block's start offset."""
    offset = batches_before = 0
    for chunk in chunks:
        offsets, prior_batch_counts = [], []
        for block, next_offsets, batch_counts in zip(
            chunk["block"].to_pylist(), chunk["next_offset"], chunk["batches"]
        ):
            if block == 0:
                offset = batches_before = 0
            offsets.append(offset)
            prior_batch_counts.append(batches_before)
            batches_before += batch_counts[offset].as_py()
            offset = next_offsets[offset].as_py()
        yield pa.record_batch(
            {
                "group": chunk["group"],
                "block": chunk["block"],
                "offset": offsets,
                "batches_before": prior_batch_counts,
            }
        )
