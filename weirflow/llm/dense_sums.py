"""Element-wise summation of a fixed-size counter array across all partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

_STRIPE_SIZE = 1024


def sum_over_partitions(
    df: DataFrame,
    update_counters: Callable[[Iterable[pa.RecordBatch], np.ndarray], None],
    size: int,
) -> np.ndarray:
    """Sum the arrays of ``size`` integer counters that ``update_counters(batches, counters)`` fills per partition.

    The arrays are split into stripes and reduced on the executors, so only the totals are collected to the driver.
    """
    n_stripes = -(-size // _STRIPE_SIZE)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((n_stripes, _STRIPE_SIZE), np.int64)
        update_counters(batches, counters.reshape(-1)[:size])
        yield _serialize_stripes(
            {
                stripe: counters[stripe]
                for stripe in np.flatnonzero(counters.any(axis=1))
            }
        )

    def sum_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for stripe, counters in _deserialize_stripes(batches):
            sums[stripe] = sums.get(stripe, 0) + counters
        yield _serialize_stripes(sums)

    schema = "stripe bigint, counters binary"
    stripe_sums = (
        df.mapInArrow(count_partition, schema)
        .repartition("stripe")
        .mapInArrow(sum_stripes, schema)
    )
    totals = np.zeros((n_stripes, _STRIPE_SIZE), np.int64)
    for stripe, counters in _deserialize_stripes(stripe_sums.toArrow().to_batches()):
        totals[stripe] = counters
    return totals.reshape(-1)[:size]


def _serialize_stripes(stripes: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    compressed = map(zstandard.ZstdCompressor(level=1).compress, stripes.values())
    return pa.record_batch(
        {
            "stripe": pa.array(list(stripes), pa.int64()),
            "counters": pa.array(compressed, pa.binary()),
        }
    )


def _deserialize_stripes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for stripe, compressed in zip(
            batch["stripe"].to_pylist(), batch["counters"].to_pylist()
        ):
            yield stripe, np.frombuffer(decompress(compressed), np.int64)
