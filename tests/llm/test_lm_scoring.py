"""Tests for the context-mixing language model and its unigram baseline."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, fetch_sql_rows
from weirflow.llm import queries
from weirflow.llm.context_mixing import (
    MAX_ORDER,
    CodeLengthCache,
    Mixer,
    iter_gram_blocks,
    compute_context_keys,
)
from weirflow.llm.lm_scoring import score_documents, train_language_model
from weirflow.llm.unigrams import count_unigrams, compute_partial_scores


def extract_grams(texts):
    """Return the byte n-grams of all texts as a single array."""
    return np.concatenate(
        [grams for grams, _ in iter_gram_blocks(pa.array(texts), 1000)]
    )


def baseline(train_texts, texts):
    """Return each text's expected (token count, known token count, log10 probability) and the training token count."""

    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    denominator = counts.total() + len(counts) + 1
    freqs_per_text = ([counts[token] for token in tokenize(text)] for text in texts)
    scores = [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((n + 1) / denominator) for n in freqs),
        )
        for freqs in freqs_per_text
    ]
    return [pytest.approx(score, rel=1e-10) for score in scores], counts.total()


def test_baseline_matches_reference_and_held_out_bits_per_byte_is_low(
    spark, corpus_dir, corpus
):
    texts = dict(fetch_sql_rows(corpus, "SELECT doc_id, text FROM documents"))
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in texts}
    expected, train_tokens = baseline(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], texts.values()
    )

    actual = collect_sorted_rows(queries.language_model_scores(spark, corpus_dir))

    assert [(*row[:2], row[4]) for row in actual] == [
        (*pair, train_tokens) for pair in held_out.items()
    ]
    assert [(*row[2:4], row[5]) for row in actual] == expected
    assert all(-math.inf < row[6] < 0 for row in actual)
    assert np.median([row[7] for row in actual if row[1]]) < 2.5


@pytest.fixture(scope="module")
def sentences():
    rng = random.Random(0)
    parts = (
        ["the cat", "a dog", "Élan"],
        ["sleeps near", "runs past"],
        ["the mill", "an old tree"],
        range(40),
    )
    return [" ".join(str(rng.choice(part)) for part in parts) for _ in range(300)]


@pytest.fixture(scope="module")
def model(spark, sentences):
    return train_language_model(
        create_docs_df(spark, enumerate(sentences)), table_bits=16, max_frequent_words=8
    )


def test_next_byte_probabilities_sum_to_one(model):
    grams = extract_grams(["the cat qx"])
    continuations = (grams >> 8 << 8)[:, None] | np.arange(256, dtype=np.uint64)

    bits = model.mixer.code_lengths(
        continuations.ravel(), model.counters.value
    ).reshape(-1, 256)

    assert (2**-bits).sum(axis=1) == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("block_grams", [1, 7, 10_000])
def test_gram_blocks_cover_every_byte_with_context_for_any_block_size(block_grams):
    normalized = [
        b" ".join((text or "").encode().lower().split()) for text in EDGE_CASE_TEXTS
    ]
    padded = [b"\xff" * MAX_ORDER + text + b"\xff" for text in normalized]
    expected = [
        int.from_bytes(text[i - MAX_ORDER : i + 1])
        for text in padded
        for i in range(MAX_ORDER, len(text))
    ]

    grams, counts = zip(*iter_gram_blocks(pa.array(EDGE_CASE_TEXTS), block_grams))

    assert np.concatenate(grams).tolist() == expected
    assert sum(counts).tolist() == [len(text) + 1 for text in normalized]
    assert all(
        len(block) == counts_per_text.sum() <= block_grams
        for block, counts_per_text in zip(grams, counts)
    )


def test_cached_code_lengths_match_model_despite_slot_collisions(sentences, model):
    cache = CodeLengthCache(model.mixer, model.counters.value, slot_bits=6)

    for text in ["\0" * 9, *sentences[:50], "", ""]:
        grams = extract_grams([text])
        assert cache.code_lengths(grams) == pytest.approx(
            model.mixer.code_lengths(grams, model.counters.value)
        )


def test_training_improves_mixer_and_is_independent_of_partitioning(
    spark, sentences, model
):
    grams = extract_grams(sentences)
    untrained_bits = Mixer.from_parameters().code_lengths(grams, model.counters.value)

    repartitioned_model = train_language_model(
        create_docs_df(spark, enumerate(sentences)).repartition(5), table_bits=16
    )

    assert (
        model.mixer.code_lengths(grams, model.counters.value).sum()
        < untrained_bits.sum()
    )
    assert np.array_equal(
        repartitioned_model.mixer.parameters(), model.mixer.parameters()
    )


def test_score_depends_on_word_order_but_not_case_or_whitespace(
    spark, sentences, model
):
    texts = [
        "the cat runs past the mill 7",
        "The  CAT\truns past the mill 7\n",
        "7 mill past the the runs cat",
    ]
    texts += [None, "", "élan Élan unheard"]
    docs = with_conflicting_columns(
        create_docs_df(spark, [*enumerate(texts), (5, texts[5])]), "row", "word", "bits"
    )

    actual = collect_sorted_rows(
        score_documents(docs, model).select(
            "doc_id", "n_tokens", "n_known", "base_score", "score"
        )
    )

    assert [row[1:4] for row in actual] == baseline(sentences, [*texts, texts[5]])[0]
    original, reformatted, scrambled, null, empty, *_ = (row[4] for row in actual)
    assert (original, null) == pytest.approx((reformatted, empty))
    assert scrambled < 2 * original


def test_context_counts_are_exact_and_zero_for_unseen_contexts(sentences, model):
    train_counts = Counter(
        gram.to_bytes(MAX_ORDER + 1) for gram in extract_grams(sentences).tolist()
    )
    grams = extract_grams([sentences[0], "the cat qx", "\0~ élan"])
    expected = np.zeros((MAX_ORDER + 1, len(grams), 9))
    for order, i in np.ndindex(expected.shape[:2]):
        gram = int(grams[i]).to_bytes(MAX_ORDER + 1)
        for train_gram, count in train_counts.items():
            if train_gram[-1 - order : -1] == gram[-1 - order : -1]:
                expected[
                    order, i, 8 - (train_gram[-1] ^ gram[-1]).bit_length()
                ] += count

    assert np.array_equal(
        model.counters.value.tallies_of(compute_context_keys(grams)), expected
    )
    assert not expected[-1, -1].any()


@pytest.mark.parametrize("table_bits", [0, 10])
def test_scores_are_independent_of_broadcast_table_size(
    spark, sentences, table_bits, without_broadcasts
):
    texts = [*sentences, " ".join(generate_words(0, 500))]
    train_df = create_docs_df(spark, enumerate(texts))
    docs = create_docs_df(
        spark,
        [
            *enumerate([*texts, " ".join(generate_words(1, 500)), *EDGE_CASE_TEXTS]),
            (0, texts[0]),
            (None, "w1"),
        ],
    )
    full_model = train_language_model(train_df)
    split_model = train_language_model(train_df, table_bits)

    expected, actual = (
        collect_sorted_rows(score_documents(docs, lm).select("doc_id", "score"))
        for lm in (full_model, split_model)
    )

    assert actual == [
        (doc_id, pytest.approx(score, rel=1e-6)) for doc_id, score in expected
    ]
    assert np.array_equal(split_model.mixer.parameters(), full_model.mixer.parameters())
    assert (
        len(split_model.counters.value.keys)
        <= 2**table_bits
        < len(full_model.counters.value.keys)
    )


def test_long_frequent_word_uses_local_lookup_instead_of_join(spark):
    long_word = "x" * 5000
    unigrams = count_unigrams(
        create_docs_df(
            spark, [(doc_id, f"{long_word} w{doc_id}") for doc_id in range(9)]
        ),
        max_frequent_words=1,
    )

    scores = compute_partial_scores(
        pa.array([long_word.upper(), f"{long_word}y"]), unigrams.frequent
    )

    assert unigrams.frequent.nbytes < 100
    assert scores["frequent_log_counts"].tolist() == [1, 0]
    assert scores["rare_words"].value_lengths().to_pylist() == [0, 1]


def test_model_trained_on_empty_corpus_scores_eight_bits_per_byte(spark):
    model = train_language_model(create_docs_df(spark, []), table_bits=10)

    scores_df = score_documents(create_docs_df(spark, [(None, "a b")]), model)

    assert collect_sorted_rows(
        scores_df.select("n_known", "base_score", "bits_per_byte")
    ) == [(0, 0, pytest.approx(8))]
    assert score_documents(create_docs_df(spark, []), model).isEmpty()
