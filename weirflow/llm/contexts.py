"""Exact next-byte counts for every context in a corpus.

The number of contexts grows with the corpus, so they are stored in a table. The most frequent ones, up to a size limit,
are broadcast for map-side lookups, and the rest are joined. The limit affects where a count is stored, not its value.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.llm.batches import matrix_to_list_array
from weirflow.llm.context_mixing import (
    ORDER_MARKERS,
    COUNTS_PER_KEY,
    Counters,
    compute_context_keys,
    count_common_prefix_bits,
)
from weirflow.workspace import materialize


def count_contexts(
    grams: DataFrame, max_broadcast_keys: int
) -> tuple[Broadcast, DataFrame | None]:
    """Aggregate gram counts into broadcast ``Counters`` for frequent contexts and a table of rare ones, if any."""
    keys = F.array(*(F.col("gram") % marker + marker for marker in ORDER_MARKERS))
    contexts = (
        grams.select(F.explode(keys).alias("key"), "count")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
        .groupBy(F.shiftright("key", 8).alias("context"))
        .agg(
            F.collect_list(F.struct("key", "count")).alias("followers"),
            F.sum("count").alias("count"),
        )
    )
    contexts = materialize(contexts, "contexts")
    frequency_band = F.floor(4 * F.log2("count")).alias("band")
    band_sizes = sorted(
        contexts.groupBy(frequency_band).agg(F.sum(F.size("followers"))).collect(),
        reverse=True,
    )
    cumulative_keys = np.cumsum([n_keys for _, n_keys in band_sizes])
    max_rare_band = next(
        (
            row.band
            for row, n_keys in zip(band_sizes, cumulative_keys)
            if n_keys > max_broadcast_keys
        ),
        -1,
    )
    frequent = (
        contexts.filter(frequency_band > max_rare_band)
        .select(F.inline("followers"))
        .toArrow()
        .sort_by("key")
    )
    counters = Counters.of(
        frequent["key"].to_numpy().view(np.uint64),
        frequent["count"].to_numpy(),
        max_rare_band < 0,
    )
    rare_contexts = (
        None
        if counters.is_whole
        else contexts.filter(frequency_band <= max_rare_band).drop("count")
    )
    return grams.sparkSession.sparkContext.broadcast(counters), rare_contexts


def with_rare_counters(
    grams: DataFrame, frequent_counters: Broadcast, rare_contexts: DataFrame | None
) -> DataFrame:
    """Join each distinct ``gram`` with the counters of its rare contexts, if any, for use by ``gather_counters``."""
    if rare_contexts is None:
        return grams

    def find_rare_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = compute_context_keys(batch["gram"].to_numpy().view(np.uint64))
            orders, row_indices = np.nonzero(~frequent_counters.value.covers(keys))
            yield pa.record_batch(
                {
                    "gram": batch["gram"].take(row_indices),
                    "key": keys[orders, row_indices].view(np.int64),
                }
            )

    rare_counters = (
        grams.select("gram")
        .mapInArrow(find_rare_keys, "gram bigint, key bigint")
        .withColumn("context", F.shiftright("key", 8))
        .join(rare_contexts, "context")
        .mapInArrow(
            _aggregate_bit_counts, "gram bigint, key bigint, tallies array<float>"
        )
        .groupBy("gram")
        .agg(F.collect_list(F.struct("key", "tallies")).alias("rare_counters"))
    )
    return grams.join(rare_counters, "gram", "left")


def gather_counters(
    grams: pa.Table | pa.RecordBatch, frequent_counters: Counters
) -> Counters:
    """Combine the frequent counters with the rare ones that ``with_rare_counters`` joined to these rows."""
    if frequent_counters.is_whole:
        return frequent_counters
    rare_counters = pc.list_flatten(grams["rare_counters"])
    keys, first_indices = np.unique(
        pc.struct_field(rare_counters, "key").to_numpy(), return_index=True
    )
    bit_counts = (
        pc.list_flatten(pc.struct_field(rare_counters, "tallies"))
        .to_numpy()
        .reshape(-1, COUNTS_PER_KEY)
    )
    return replace(
        frequent_counters,
        others=Counters(
            keys.view(np.uint64), bit_counts[first_indices], is_whole=False
        ),
    )


def _aggregate_bit_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate the next-byte counts (up to 256 ``followers``) of each key's context into that key's bit counts."""
    for batch in batches:
        next_bytes = batch["followers"].flatten()
        row_indices = np.repeat(
            np.arange(len(batch)), batch["followers"].value_lengths().to_numpy()
        )
        prefix_bits = count_common_prefix_bits(
            batch["key"].to_numpy()[row_indices], next_bytes.field("key").to_numpy()
        )
        bit_counts = np.bincount(
            row_indices * COUNTS_PER_KEY + prefix_bits,
            next_bytes.field("count").to_numpy(),
            len(batch) * COUNTS_PER_KEY,
        )
        count_lists = matrix_to_list_array(
            bit_counts.astype(np.float32).reshape(-1, COUNTS_PER_KEY)
        )
        yield pa.record_batch(
            {"gram": batch["gram"], "key": batch["key"], "tallies": count_lists}
        )
