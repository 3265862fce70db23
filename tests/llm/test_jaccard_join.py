"""Tests for the Chosen Path similarity join and connected components, checked against brute-force results."""

import random
from itertools import combinations, pairwise
from unittest.mock import Mock

import pytest

from tests.llm.support import (
    compute_expected_classes,
    create_docs_df,
    generate_words,
    capture_tile_members,
    with_conflicting_columns,
)
from tests.support import (
    assert_plans_scale,
    executed_plans,
    create_df,
    collect_sorted_rows,
    fetch_sql_rows,
)
from weirflow.llm import jaccard_join, queries, sql
from weirflow.llm.components import connected_components
from weirflow.llm.jaccard_join import (
    ChosenPathConfig,
    drop_near_duplicates,
    assign_similarity_classes,
)


def find_similar_pairs(texts):
    shingles = {
        doc_id: set(zip(*(words[shift:] for shift in range(5))))
        for doc_id, words in texts.items()
    }
    return [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]


def replace_random_words(words, n_edits, seed):
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return [f"edit{seed}" if i in positions else word for i, word in enumerate(words)]


def collect_similarity_classes(spark, texts, config):
    classes_df = assign_similarity_classes(
        create_docs_df(
            spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
        ),
        config,
    )
    return collect_sorted_rows(classes_df.select("doc_id", "n_links", "class_id"))


def test_similarity_classes_match_all_pairs_reference(spark, corpus_dir, corpus):
    ids = [
        doc_id for (doc_id,) in fetch_sql_rows(corpus, "SELECT doc_id FROM documents")
    ]

    with executed_plans(spark) as plans:
        actual = collect_sorted_rows(
            queries.similar_documents(spark, corpus_dir).select(
                "doc_id", "n_links", "class_id"
            )
        )

    assert actual == compute_expected_classes(
        ids, fetch_sql_rows(corpus, sql.SIMILAR_PAIRS)
    )
    assert_plans_scale(plans)


def test_splitting_and_tiling_preserve_link_counts_near_threshold(spark):
    rng = random.Random(0)
    base = generate_words(1, 104)
    variants = [
        [f"x{rng.random()}" if rng.random() < 0.012 else word for word in base]
        for _ in range(90)
    ]
    exactly_at_threshold = [
        generate_words(2, 14),
        generate_words(2, 12),
        generate_words(2, 11),
    ]
    texts = dict(
        enumerate(
            variants
            + exactly_at_threshold
            + [base[:50] + generate_words(seed, 50) for seed in range(3, 40)]
        )
    )
    pairs = find_similar_pairs(texts)

    actual = collect_similarity_classes(
        spark,
        texts,
        ChosenPathConfig(target_recall=0.999_999, small_bucket=4, block_sets=8),
    )

    assert (90, 91) in pairs
    assert actual == compute_expected_classes(texts, pairs)


def test_links_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    base = generate_words(1, 200)
    n_docs = 3000
    config = ChosenPathConfig()
    tiles = capture_tile_members(jaccard_join, monkeypatch)

    actual = collect_similarity_classes(
        spark,
        {doc_id: replace_random_words(base, 1, doc_id) for doc_id in range(n_docs)},
        config,
    )

    assert actual == [(doc_id, n_docs - 1, 0) for doc_id in range(n_docs)]
    assert tiles[0].count() < n_docs * config.runs / 2


def make_skewed_near_duplicates():
    """Build near-duplicate pairs that all share a passage, plus one large near-duplicate cluster."""
    paired_texts = [
        generate_words(1, 30)
        + replace_random_words(generate_words(10 + seed // 2, 70), 1, seed)
        for seed in range(60)
    ]
    return dict(
        enumerate(
            paired_texts
            + [
                replace_random_words(generate_words(2, 100), 1, seed)
                for seed in range(60)
            ]
        )
    )


def test_paths_in_skewed_buckets_do_not_fan_out(spark, monkeypatch):
    texts = make_skewed_near_duplicates()
    materialize_spy = Mock(wraps=jaccard_join.materialize)
    monkeypatch.setattr(jaccard_join, "materialize", materialize_spy)

    actual = collect_similarity_classes(spark, texts, ChosenPathConfig(small_bucket=4))

    assert actual == compute_expected_classes(texts, find_similar_pairs(texts))
    steps = [
        call.args[0]
        for call in materialize_spy.call_args_list
        if call.args[1] == "paths"
    ]
    assert {
        count
        for step in steps
        for *_, count in collect_sorted_rows(step.groupBy("item", "run").count())
    } == {1}


def test_only_oversized_buckets_are_joined_with_cliques(spark, monkeypatch):
    texts = make_skewed_near_duplicates()
    config = ChosenPathConfig(small_bucket=4, block_sets=16)
    with_block_spy = Mock(wraps=jaccard_join.with_block)
    monkeypatch.setattr(jaccard_join, "with_block", with_block_spy)

    actual = collect_similarity_classes(spark, texts, config)

    assert actual == compute_expected_classes(texts, find_similar_pairs(texts))
    assert min(
        collect_sorted_rows(with_block_spy.call_args.args[0].select("members"))
    ) > (config.block_sets,)


@pytest.mark.usefixtures("without_broadcasts")
def test_cliques_preserve_links_to_duplicates_outliers_and_other_cliques(spark):
    base_a = generate_words(1, 200)
    base_b = base_a[:183] + generate_words(2, 17)
    variants = [
        replace_random_words(base_a if seed % 3 else base_b, 1, seed)
        for seed in range(120)
    ]
    outliers = [
        replace_random_words(base_a, 2 + seed % 4, seed) for seed in range(120, 150)
    ]
    texts = dict(enumerate(outliers + variants + variants[:10]))

    actual = collect_similarity_classes(
        spark,
        texts,
        ChosenPathConfig(target_recall=0.999_999, small_bucket=4, block_sets=16),
    )

    assert actual == compute_expected_classes(texts, find_similar_pairs(texts))


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    text = " ".join(generate_words(1, 50))
    rows = [
        (None, text),
        (1, None),
        (2, ""),
        (3, ""),
        (4, text),
        (4, text),
        (5, f"{text} more"),
    ]
    rows += [(6, "a b"), (7, "a  b")]

    deduped_df = drop_near_duplicates(
        with_conflicting_columns(create_docs_df(spark, rows), "id", "kept", "n")
    )

    assert deduped_df.columns == [
        "doc_id",
        "text",
        "id",
        "kept",
        "n",
        "_input_row",
        "odd.name",
    ]
    assert collect_sorted_rows(deduped_df.select("doc_id", "kept")) == [
        (doc_id, "mine") for doc_id in (None, 1, 2, 3, 4, 6)
    ]
    assert drop_near_duplicates(create_docs_df(spark, [])).isEmpty()


@pytest.mark.usefixtures("without_broadcasts")
def test_connected_components_on_shuffled_chain_and_skewed_star_graph(spark):
    chain = random.Random(0).sample(range(30), 30)
    edges = [*pairwise(chain), *((150, leaf) for leaf in range(100, 150)), (200, 200)]

    components_df = connected_components(create_df(spark, "a bigint, b bigint", edges))

    assert collect_sorted_rows(components_df) == [
        (node, 0) for node in range(1, 30)
    ] + [(node, 100) for node in range(101, 151)]
