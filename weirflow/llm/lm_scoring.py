"""Text likelihood scoring with a context-mixing language model trained on the corpus.

The model's only input for a byte is its gram, so the corpus is first reduced to a table of gram counts. The bit
counters are exact per-context sums over that table. The mixer is then trained online on the full table, in parallel
shards whose parameters are averaged. Results are independent of how the documents are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.llm.batches import (
    lengths_to_offsets,
    build_list_array,
    materialize_in_small_batches,
    iter_text_chunks,
)
from weirflow.llm.context_mixing import CodeLengthCache, Mixer, iter_gram_blocks
from weirflow.llm.contexts import count_contexts, gather_counters, with_rare_counters
from weirflow.llm.unigrams import (
    PARTIAL_SCORES_SCHEMA,
    Unigrams,
    count_unigrams,
    compute_partial_scores,
)
from weirflow.operators.lookup import lookup
from weirflow.session import get_parallelism

_SHARD_GRAMS = 250_000
_MAX_VISITS = 1 << 16
_COUNT_BATCH_SIZE = 1 << 22
_SCORE_BATCH_SIZE = 1 << 18
# Average in fixed point so that the result is independent of summation order.
_FIXED_POINT_SCALE = 1 << 24


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: broadcast bit ``counters``, optional ``rare_contexts``, a ``mixer`` and a unigram ``baseline``."""

    counters: Broadcast
    rare_contexts: DataFrame | None
    mixer: Mixer
    baseline: Unigrams


def train_language_model(
    docs: DataFrame, table_bits: int = 22, max_frequent_words: int = 1 << 19
) -> LanguageModel:
    """Train a language model on the full ``text`` of every document.

    Counters for at most ``2 ** table_bits`` (context, byte) pairs are broadcast, at 44 bytes per pair. The rest
    are joined, so the scores do not depend on that limit.
    """
    partial_counts = docs.select("text").mapInArrow(
        _count_grams, "gram bigint, count bigint"
    )
    grams = materialize_in_small_batches(
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count")), "grams"
    )
    n_distinct, n_total = grams.agg(F.count("*"), F.sum("count")).first()
    n_shards = max(1, math.ceil(n_distinct / _SHARD_GRAMS))
    counters, rare_contexts = count_contexts(grams, 1 << table_bits)
    grams_with_counters = with_rare_counters(grams, counters, rare_contexts)
    mixer = (
        _train_mixer(grams_with_counters, counters, n_total / n_distinct, n_shards)
        if n_distinct
        else Mixer.from_parameters()
    )
    return LanguageModel(
        counters, rare_contexts, mixer, count_unigrams(docs, max_frequent_words)
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the log10 probability ``score``, ``bits_per_byte`` and ``n_bytes`` for every row.

    Each text is normalised by lower-casing A to Z, joining its words with single spaces and appending an end marker.
    The baseline adds ``n_tokens`` (words plus the end marker), ``n_known`` (those seen in training) and ``base_score``.

    Scoring does not update the model, so identical texts get identical scores. Null text is treated as empty. A model
    trained on no text yields eight bits per byte. Other columns are ignored.
    """
    counters, mixer = model.counters, model.mixer
    frequent_words = docs.sparkSession.sparkContext.broadcast(model.baseline.frequent)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = None
        for chunk in iter_text_chunks(batches):
            cache = cache or CodeLengthCache(mixer, counters.value)
            partial_bits = _compute_partial_bits(chunk["text"], cache)
            baseline_scores = compute_partial_scores(
                chunk["text"], frequent_words.value
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], **partial_bits, **baseline_scores}
            )

    partial_scores = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        score_partition,
        f"doc_id bigint, bits double, n_bytes bigint, rare_grams array<bigint>, {PARTIAL_SCORES_SCHEMA}",
    )
    score_columns = {
        "score": -F.col("bits") * math.log10(2),
        "bits_per_byte": F.col("bits") / F.col("n_bytes"),
    }
    return (
        model.baseline.completed(_with_rare_bits(partial_scores, model))
        .withColumns(score_columns)
        .drop("bits")
    )


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        for grams, _ in iter_gram_blocks(chunk["text"], _COUNT_BATCH_SIZE):
            distinct_grams, counts = np.unique(grams, return_counts=True)
            yield pa.record_batch(
                {"gram": distinct_grams.view(np.int64), "count": counts}
            )


def _train_mixer(
    grams: DataFrame, counters: Broadcast, mean_count: float, n_shards: int
) -> Mixer:
    """Train one mixer per shard and average their parameters.

    A frequent gram's count is split across many weighted samples, so each shard approximates the corpus distribution.
    """

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        mixer = Mixer.from_parameters()
        shard_counters = gather_counters(shard, counters.value)
        mixer.learn(
            shard["gram"].to_numpy().view(np.uint64),
            shard["share"].to_numpy(),
            shard_counters,
        )
        values = np.rint(mixer.parameters() * _FIXED_POINT_SCALE).astype(np.int64)
        return pa.table({"parameter": np.arange(len(values)), "value": values})

    n_samples = F.least(F.ceil(F.col("count") / mean_count), F.lit(_MAX_VISITS))
    mean_parameters = (
        grams.select(
            "*",
            (F.col("count") / n_samples).alias("share"),
            F.explode(F.sequence(F.lit(1), n_samples)),
        )
        .withColumn("draw", F.xxhash64("gram", "col"))
        .drop("count", "col")
        .withColumn("shard", F.pmod("draw", F.lit(n_shards)))
        .repartition(get_parallelism(grams.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "parameter bigint, value bigint")
        .groupBy("parameter")
        .agg((F.sum("value") / F.count("*") / _FIXED_POINT_SCALE).alias("value"))
    )
    return Mixer.from_parameters(
        mean_parameters.toArrow().sort_by("parameter")["value"].to_numpy()
    )


def _compute_partial_bits(
    texts: pa.Array, cache: CodeLengthCache
) -> dict[str, pa.Array | np.ndarray]:
    """Return each text's ``n_bytes``, the ``bits`` for bytes in frequent contexts, and the unscored ``rare_grams``."""
    bits = np.zeros(len(texts))
    n_bytes = np.zeros(len(texts), np.int64)
    n_rare = np.zeros(len(texts), np.int64)
    rare_grams = []
    for grams, counts in iter_gram_blocks(texts, _SCORE_BATCH_SIZE):
        text_indices = np.flatnonzero(counts)
        code_lengths = cache.code_lengths(grams)
        starts = lengths_to_offsets(counts)[text_indices]
        rare_indices = np.flatnonzero(np.isnan(code_lengths))
        code_lengths[rare_indices] = 0
        bits[text_indices] += np.add.reduceat(code_lengths, starts)
        n_bytes += counts
        n_rare += np.diff(np.searchsorted(rare_indices, lengths_to_offsets(counts)))
        rare_grams.append(grams[rare_indices].view(np.int64))
    return {
        "bits": bits,
        "n_bytes": n_bytes,
        "rare_grams": build_list_array(
            np.concatenate(rare_grams), lengths_to_offsets(n_rare)
        ),
    }


def _with_rare_bits(partial_scores: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the code lengths of each row's ``rare_grams`` to its ``bits``. Each distinct gram is scored only once."""
    if model.rare_contexts is None:
        return partial_scores.drop("rare_grams")
    counters, mixer = model.counters, model.mixer

    def score_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = mixer.code_lengths(
                batch["gram"].to_numpy().view(np.uint64),
                gather_counters(batch, counters.value),
            )
            yield pa.record_batch({"gram": batch["gram"], "rare_bits": bits})

    indexed_scores = materialize_in_small_batches(
        partial_scores.withColumn("row", F.monotonically_increasing_id()),
        "partial-bits",
    )
    occurrences = indexed_scores.select("row", F.explode("rare_grams").alias("gram"))
    grams_with_counters = with_rare_counters(
        occurrences.select("gram").distinct(), counters, model.rare_contexts
    )
    code_lengths = materialize_in_small_batches(
        grams_with_counters.mapInArrow(score_grams, "gram bigint, rare_bits double"),
        "rare-bits",
    )
    rare_bits = (
        lookup(occurrences, code_lengths, ["gram"])
        .groupBy("row")
        .agg(F.sum("rare_bits").alias("rare_bits"))
    )
    joined = indexed_scores.drop("rare_grams").join(rare_bits, "row", "left")
    return joined.withColumn("bits", F.col("bits") + F.zeroifnull("rare_bits")).drop(
        *rare_bits.columns
    )
