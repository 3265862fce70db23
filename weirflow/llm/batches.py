"""Helpers for splitting a task's Arrow batches into size-bounded chunks and converting between Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from weirflow.session import overriding, get_parallelism
from weirflow.workspace import materialize

CHUNK_BYTES = 4 << 20

# Per-row size overhead, which keeps a chunk of empty texts below 2^16 rows.
_ROW_BYTES = 128
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(3 << 20)}


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``keys``, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slices(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each with a total weight below ``limit`` excluding its last element."""
    return pairwise(
        find_run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``max_bytes`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        for start, stop in slices(sizes, max_bytes):
            yield batch.slice(start, stop - start)
    # Python workers are reused and would otherwise retain their peak memory allocation across tasks.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def materialize_in_small_batches(df: DataFrame, label: str) -> DataFrame:
    """Run ``materialize`` with a reduced Arrow batch size, for plans that pass text to Python.

    By default Spark sends batches of up to 64 MB, and both the JVM and Python buffer several copies off-heap.
    """
    with overriding(df.sparkSession, _SMALL_BATCH_CONF):
        return materialize(df, label)


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return build_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def map_whole_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches that are sorted by the integer ``keys`` and contain only complete groups.

    Unlike ``applyInArrow``, this passes many small groups per call. The caller must limit the group size.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_group = None
        for batch in batches:
            combined = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            last_group_start = find_run_offsets(
                *(combined[key].to_numpy() for key in keys)
            )[-2]
            if last_group_start:
                yield from func(combined.slice(0, last_group_start))
            pending_group = combined.slice(last_group_start)
        if pending_group is not None:
            yield from func(pending_group)

    partitioned_df = df.repartition(
        get_parallelism(df.sparkSession), *keys
    ).sortWithinPartitions(*keys)
    return partitioned_df.mapInArrow(process_partition, schema)
