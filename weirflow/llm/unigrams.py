"""A unigram model of lowercased words with add-one smoothing, used as a baseline for language model scores.

The vocabulary grows with the corpus, so it stays in a DataFrame. A bounded number of the most frequent words are
broadcast and looked up map-side. Only rare words are joined, so the join has no hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.llm.batches import (
    lengths_to_offsets,
    build_list_array,
    materialize_in_small_batches,
    iter_text_chunks,
)
from weirflow.llm.words import TokenizedTexts

PARTIAL_SCORES_SCHEMA = (
    "n_words bigint, frequent_log_counts double, rare_words array<string>"
)

_MAX_UNHASHED_WORD_BYTES = 64


@dataclass(frozen=True)
class Unigrams:
    """Per-word ``counts``, their ``frequent`` subset, and corpus totals that count each end of text as a token."""

    counts: DataFrame
    frequent: pa.Table
    texts: int
    tokens: int
    distinct_tokens: int

    def completed(self, partial_scores: DataFrame) -> DataFrame:
        """Replace the ``PARTIAL_SCORES_SCHEMA`` columns with ``n_tokens``, ``n_known`` and ``base_score``."""
        with_row_ids = partial_scores.withColumn("row", F.monotonically_increasing_id())
        materialized = materialize_in_small_batches(with_row_ids, "partial-scores")
        rare_scores = (
            materialized.select("row", F.explode("rare_words").alias("word"))
            .join(self.counts, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
            )
        )
        n_tokens = F.col("n_words") + 1
        log_counts = (
            F.col("frequent_log_counts")
            + F.zeroifnull("rare_log_counts")
            + math.log10(self.texts + 1)
        )
        scores = {
            "n_tokens": n_tokens,
            "n_known": F.col("n_words")
            - F.col("rare_words")
            + F.zeroifnull("rare_known")
            + min(self.texts, 1),
            "base_score": log_counts
            - n_tokens * math.log10(self.tokens + self.distinct_tokens + 1),
        }
        joined = materialized.withColumn("rare_words", F.size("rare_words")).join(
            rare_scores, "row", "left"
        )
        return joined.withColumns(scores).drop(
            *rare_scores.columns, "n_words", "frequent_log_counts", "rare_words"
        )


def count_unigrams(docs: DataFrame, max_frequent_words: int = 1 << 19) -> Unigrams:
    """Count the words in the ``text`` column. A null text is treated as empty and still contributes an end token."""
    partial_counts = docs.select("text").mapInArrow(
        _count_words, "word string, count bigint"
    )
    counts = materialize_in_small_batches(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )
    band = F.floor(4 * F.log2("count")).alias("band")
    histogram = sorted(
        counts.groupBy(band).agg(F.count("*"), F.sum("count")).collect(), reverse=True
    )
    cumulative_words = np.cumsum([num_words for _, num_words, _ in histogram])
    cutoff_band = next(
        (
            row.band
            for row, num_words in zip(histogram, cumulative_words)
            if num_words > max_frequent_words
        ),
        -1,
    )
    frequent = counts.filter(band > cutoff_band).toArrow()
    num_texts = docs.count()
    num_tokens = sum(row[2] for row in histogram) + num_texts
    num_distinct = sum(row[1] for row in histogram) + min(num_texts, 1)
    return Unigrams(
        counts, frequent.combine_chunks(), num_texts, num_tokens, num_distinct
    )


def compute_partial_scores(
    texts: pa.Array, frequent: pa.Table
) -> dict[str, pa.Array | np.ndarray]:
    """Score a chunk's ``frequent`` words and list the rest for later lookup, as ``PARTIAL_SCORES_SCHEMA`` columns."""
    words = _tokenize_words(texts)
    vocabulary_counts = np.zeros(len(words.vocabulary) + 1)
    codes = pc.index_in(frequent["word"], words.vocabulary).fill_null(-1).to_numpy()
    vocabulary_counts[codes] = frequent["count"].to_numpy()
    word_log_counts = np.log10(vocabulary_counts + 1)[words.codes]
    is_rare = word_log_counts == 0
    log_count_sums = np.bincount(
        np.repeat(np.arange(len(texts)), words.counts), word_log_counts, len(texts)
    )
    return {
        "n_words": words.counts,
        "frequent_log_counts": log_count_sums.astype(np.float64),
        "rare_words": build_list_array(
            words.vocabulary.take(words.codes[is_rare]),
            lengths_to_offsets(is_rare)[words.bounds],
        ),
    }


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercased words, replacing long words with a space-prefixed digest to bound their size."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    is_long = pc.greater(pc.binary_length(words.vocabulary), _MAX_UNHASHED_WORD_BYTES)
    long_words = words.vocabulary.filter(is_long).cast(pa.binary()).to_pylist()
    digests = pa.array(
        [f" {xxhash.xxh3_128_hexdigest(word)}" for word in long_words],
        words.vocabulary.type,
    )
    return replace(
        words, vocabulary=pc.replace_with_mask(words.vocabulary, is_long, digests)
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = _tokenize_words(chunk["text"])
        counts = np.bincount(words.codes, minlength=len(words.vocabulary))
        yield pa.record_batch({"word": words.vocabulary, "count": counts}).filter(
            counts > 0
        )
