"""Tests for substring deduplication, checked against brute-force results."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_docs_df, with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_plans_scale,
    executed_plans,
    collect_sorted_rows,
)
from weirflow.llm import queries, sql
from weirflow.llm.substring_dedup import ShardingConfig, remove_repeated_spans
from weirflow.llm.suffix_automaton import SuffixAutomaton


def find_covered_positions(words, earlier_docs, min_words):
    seen_ngrams = {
        tuple(doc[start : start + min_words])
        for doc in earlier_docs
        for start in range(len(doc) - min_words + 1)
    }
    starts = [
        start
        for start in range(len(words))
        if tuple(words[start : start + min_words]) in seen_ngrams
    ]
    return {start + offset for start in starts for offset in range(min_words)}


def test_substring_deduplication_matches_sql(spark, corpus_dir, corpus):
    with executed_plans(spark) as plans:
        assert_matches_sql(
            queries.repeated_passages(spark, corpus_dir),
            corpus,
            sql.WORDS_WITHOUT_REPEATS,
        )

    assert_plans_scale(plans)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_automaton_matches_only_spans_from_earlier_documents(docs, min_words):
    automaton = SuffixAutomaton.of(enumerate(docs))

    for doc_id, words in enumerate(docs):
        spans = automaton.matched_spans(words, doc_id, min_words)
        assert [pos for span in spans for pos in range(*span)] == sorted(
            find_covered_positions(words, docs[:doc_id], min_words)
        )


@pytest.mark.usefixtures("without_broadcasts")
def test_results_are_unchanged_by_small_shards_lanes_and_two_fingerprint_shuffles(
    spark,
):
    rng = random.Random(0)
    shared_passage = rng.choices("abcde", k=70)
    docs = [
        rng.choices("abcde", k=rng.randrange(12))
        + shared_passage[rng.randrange(70) :] * (i % 2)
        for i in range(24)
    ]
    rows = rng.sample(
        [(i - 5, " ".join(words)) for i, words in enumerate(docs)], len(docs)
    )
    sharding = ShardingConfig(broadcast_words=8, shard_words=16, group_bytes=2)

    deduped_df = remove_repeated_spans(
        create_docs_df(spark, rows).repartition(3), 4, sharding
    ).select("doc_id", "kept_text")

    for i, (_, kept_text) in enumerate(collect_sorted_rows(deduped_df)):
        removed_positions = find_covered_positions(docs[i], docs[:i], 4)
        assert kept_text.split() == [
            word for pos, word in enumerate(docs[i]) if pos not in removed_positions
        ]


def test_preserves_whitespace_and_leaves_edge_case_rows_unchanged(spark):
    duplicate_rows = [(2, "one\ntwo a b\tc three\n")] * 2
    rows = [
        (None, "a b c"),
        (0, None),
        (1, "a b c a b c"),
        (1, "a b c x"),
        *duplicate_rows,
        (3, ""),
    ]

    deduped_df = remove_repeated_spans(
        with_conflicting_columns(create_docs_df(spark, rows), "text_hash", "spans"),
        min_words=3,
    )

    deduped_row = (2, "one\ntwo three\n", 3, [2], "mine")
    unchanged_rows = [(*row, 0, [], "mine") for row in rows]
    deduped_df = deduped_df.select(
        "doc_id", "kept_text", "n_removed", "spans.start", "text_hash"
    )
    assert collect_sorted_rows(deduped_df) == [
        *unchanged_rows[:4],
        deduped_row,
        deduped_row,
        unchanged_rows[6],
    ]
    assert remove_repeated_spans(create_docs_df(spark, [])).isEmpty()


def test_removes_all_occurrences_when_earlier_document_is_in_another_partition(spark):
    docs = create_docs_df(spark, [(1, "a b c")]).union(
        create_docs_df(spark, [(2, "a b c x a b c y a b c")])
    )

    assert collect_sorted_rows(
        remove_repeated_spans(docs, min_words=3).select("kept_text")
    ) == [("a b c",), ("x y ",)]
