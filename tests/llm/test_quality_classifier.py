"""Tests for the quality classifier."""

import zlib

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, create_docs_df, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows, fetch_sql_rows
from weirflow.llm import queries
from weirflow.llm.network import Network
from weirflow.llm.quality_classifier import (
    learn_word_vectors,
    score_quality,
    train_quality_model,
)
from weirflow.llm.words import hash_byte_strings


def test_predicts_labels_of_held_out_documents(spark, corpus_dir, corpus):
    labels = dict(
        fetch_sql_rows(
            corpus,
            "SELECT doc_id, quality FROM documents LEFT JOIN labels USING (doc_id)",
        )
    )

    actual = collect_sorted_rows(queries.quality_scores(spark, corpus_dir))

    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in labels
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in actual
    )
    for label in (0, 1):
        correct = [
            predicted == label
            for doc_id, held_out, _, predicted in actual
            if held_out and labels[doc_id] == label
        ]
        assert sum(correct) / len(correct) > 0.9


def test_words_with_same_context_share_vector_regardless_of_partitioning(spark):
    docs = create_docs_df(
        spark, enumerate(["the cat sleeps", "the dog sleeps", "a stone sinks", None])
    )

    vectors = learn_word_vectors(docs.repartition(3))

    cat, dog, stone = vectors[
        hash_byte_strings([b"cat", b"dog", b"stone"]) % len(vectors)
    ]
    assert cat @ dog == pytest.approx(1)
    assert cat @ stone < 0.5
    assert np.array_equal(vectors, learn_word_vectors(docs.coalesce(1)))


def test_calibration_corrects_overconfidence_on_noisy_labels():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(2000, 60))
    labels = ((features[:, 0] > 0) ^ (rng.random(2000) < 0.25)).astype(float)

    network = Network.fit(features[:1000], labels[:1000])

    held_out_probs = network.probabilities(features[1000:])
    assert network.temperature > 1
    assert np.maximum(held_out_probs, 1 - held_out_probs).mean() == pytest.approx(
        np.mean((held_out_probs > 0.5) == labels[1000:]), abs=0.06
    )


def test_scores_default_to_half_without_valid_labels(spark):
    docs = with_conflicting_columns(
        create_docs_df(spark, [(None, text) for text in EDGE_CASE_TEXTS] + [(1, "x")]),
        "quality",
        "score",
    )
    labels_df = create_df(
        spark, "doc_id bigint, quality int", [(None, 1), (1, None), (2, 1)]
    )

    model = train_quality_model(docs, labels_df, learn_word_vectors(docs.limit(0)))

    assert collect_sorted_rows(score_quality(docs, model).drop("doc_id")) == [
        (0.5, 1)
    ] * (len(EDGE_CASE_TEXTS) + 1)
    assert score_quality(docs.limit(0), model).isEmpty()
