"""Document quality classifier: random-indexing word vectors, pooled per document and fed to a small neural network.

Every term has a sparse random index vector, and its word vector is the sum of the index vectors of adjacent terms
across the corpus. Each word yields two terms: its spelling and its shape (``Aaaa!!``), so out-of-vocabulary words
still contribute. Terms are hashed into a fixed-size table, which is broadcast to the executors.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.llm.batches import (
    list_array_to_matrix,
    matrix_to_list_array,
    iter_text_chunks,
)
from weirflow.llm.columns import hash_sample
from weirflow.llm.dense_sums import sum_over_partitions
from weirflow.llm.network import Network
from weirflow.llm.words import TokenizedTexts, hash_byte_strings
from weirflow.operators.lookup import broadcast_if_small
from weirflow.workspace import materialize

_INDEX_SIGNS = (1, -1, 1, -1)
_SUMMARY_FEATURES = 4
_WORD_BATCH_SIZE = 8192
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


@dataclass(frozen=True)
class QualityModel:
    """A word vector table and the network that classifies the pooled vectors."""

    word_vectors: np.ndarray
    network: Network


def learn_word_vectors(
    docs: DataFrame, n_terms: int = 1 << 15, dimensions: int = 48
) -> np.ndarray:
    """Learn an ``n_terms`` by ``dimensions`` table of unit vectors from the ``text`` column, without labels.

    The sums are integers, so the table does not depend on how the rows are partitioned.
    """

    def accumulate_contexts(
        batches: Iterable[pa.RecordBatch], sums: np.ndarray
    ) -> None:
        for chunk in iter_text_chunks(batches):
            words = TokenizedTexts.of(chunk["text"])
            doc_indices = np.repeat(np.arange(len(chunk)), words.counts)
            bigram_starts = np.flatnonzero(doc_indices[1:] == doc_indices[:-1])
            left = words.codes[bigram_starts]
            right = words.codes[bigram_starts + 1]
            for hashes in _hash_terms(words):
                row_start = (hashes % n_terms).astype(np.intp) * dimensions
                for index, sign in enumerate(_INDEX_SIGNS):
                    column = ((hashes >> (20 + 10 * index)) % dimensions).astype(
                        np.intp
                    )
                    np.add.at(sums, row_start[left] + column[right], sign)
                    np.add.at(sums, row_start[right] + column[left], sign)

    sums = sum_over_partitions(
        docs.select("text"), accumulate_contexts, n_terms * dimensions
    ).reshape(n_terms, dimensions)
    vectors = _normalize_rows(sums.astype(np.float64))
    # The same frequent words dominate every context, so subtract the mean to make the vectors discriminative.
    is_seen = sums.any(axis=1)
    vectors[is_seen] -= vectors.sum(axis=0) / max(is_seen.sum(), 1)
    return _normalize_rows(vectors).astype(np.float32)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    word_vectors: np.ndarray,
    max_training_rows: int = 20_000,
) -> QualityModel:
    """Fit the network on a hash sample of up to ``max_training_rows`` labels (``doc_id``, ``quality`` 0 or 1).

    Null labels and labels with no matching document are ignored. Multiple labels for a document are averaged.
    If several texts share an id, only one is used. With no usable labels, the model scores every document 0.5.
    """
    mean_labels_df = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    sample_df = materialize(
        hash_sample(mean_labels_df, max_training_rows, "doc_id"), "labels"
    )
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(word_vectors)

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            features = matrix_to_list_array(
                _pool_word_vectors(chunk["text"], broadcast_vectors.value)
            )
            yield chunk.select(["doc_id", "quality"]).append_column(
                "features", features
            )

    examples = (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .join(broadcast_if_small(sample_df), "doc_id")
        .mapInArrow(featurize, "doc_id bigint, quality double, features array<float>")
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .withColumn("draw", F.xxhash64("doc_id"))
        .toArrow()
        .sort_by("draw")
    )
    inputs = (
        list_array_to_matrix(examples["features"])
        if len(examples)
        else np.zeros((0, _count_features(word_vectors)))
    )
    return QualityModel(
        word_vectors,
        Network.fit(inputs.astype(np.float64), examples["quality"].to_numpy()),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (probability of good quality) and ``predicted`` (1 if ``score >= 0.5``) per row.

    Null text is treated as empty. Each row, including duplicates, is scored independently from its text alone.
    """
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(model.word_vectors)
    network = model.network

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            scores = network.probabilities(
                _pool_word_vectors(chunk["text"], broadcast_vectors.value)
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

    scored_df = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        score_batches, "doc_id bigint, score double"
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _hash_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the spelling hash and the shape hash of each vocabulary entry."""
    spellings = words.spellings()
    return hash_byte_strings(spellings), ~hash_byte_strings(
        [spelling.translate(_WORD_SHAPE_TABLE) for spelling in spellings]
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _count_features(word_vectors: np.ndarray) -> int:
    return 2 * word_vectors.shape[1] + _SUMMARY_FEATURES


def _pool_word_vectors(texts: pa.Array, word_vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean spelling and shape vectors, their norms, adjacent-word similarity and log word count."""
    words = TokenizedTexts.of(texts)
    spelling_ids, shape_ids = (
        (hashes % len(word_vectors)).astype(np.intp)[words.codes]
        for hashes in _hash_terms(words)
    )
    means = np.zeros((len(texts), 2, word_vectors.shape[1]), np.float32)
    adjacent_similarity = np.zeros(len(texts), np.float32)
    for row, (doc_start, doc_end) in enumerate(pairwise(words.bounds.tolist())):
        for start in range(doc_start, doc_end, _WORD_BATCH_SIZE):
            stop = min(start + _WORD_BATCH_SIZE, doc_end)
            vectors_with_next = word_vectors.take(
                spelling_ids[start : min(stop + 1, doc_end)], axis=0
            )
            means[row, 0] += np.einsum("wd->d", vectors_with_next[: stop - start]) / (
                doc_end - doc_start
            )
            means[row, 1] += np.einsum(
                "wd->d", word_vectors.take(shape_ids[start:stop], axis=0)
            ) / (doc_end - doc_start)
            adjacent_similarity[row] += np.einsum(
                "wd,wd->", vectors_with_next[1:], vectors_with_next[:-1]
            ) / (doc_end - doc_start)
    summary_features = [
        np.linalg.norm(means, axis=2),
        adjacent_similarity,
        np.log1p(words.counts),
    ]
    return np.column_stack([means.reshape(len(texts), -1), *summary_features]).astype(
        np.float32
    )
