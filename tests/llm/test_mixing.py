"""Tests for hierarchical token budget allocation and document sampling."""

from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support import (
    assert_plans_scale,
    executed_plans,
    create_df,
    collect_sorted_rows,
)
from weirflow.llm import queries
from weirflow.llm.mixing import Level, Mixture, allocate_leaf_budgets, mix

TREE = [Level("domain", {"web": 3, "books": 1, "spam": 0}), Level("source", {"big": 2})]


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        (80, {"novels": 20, "big": 34, "mid": 17, "tiny": 9}),
        (200, {"novels": 50, "big": 100, "mid": 41, "tiny": 9}),
        (400, {"novels": 250, "big": 100, "mid": 41, "tiny": 9}),
    ],
    ids=[
        "siblings step in by weight",
        "one sibling takes the rest",
        "only then does another branch",
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, total, expected):
    available_tokens = [
        ("web", "big", 100),
        ("web", "mid", 41),
        ("web", "tiny", 9),
        ("books", "novels", 999),
        ("spam", "ads", 9),
    ]
    sizes_df = create_df(
        spark, "domain string, source string, n_tokens bigint", available_tokens
    )

    budgets_df = allocate_leaf_budgets(
        sizes_df.withColumn("leaf", F.struct("domain", "source")), Mixture(TREE, total)
    )

    assert dict(
        collect_sorted_rows(budgets_df.select("leaf.source", "budget_tokens"))
    ) == expected | {"ads": 0}


def test_each_leaf_selects_shuffled_prefix_closest_to_budget(spark, corpus_dir):
    shuffle_keys = [F.xxhash64(F.lit(0), F.lit(epoch), "doc_id") for epoch in range(2)]
    samples_by_leaf = defaultdict(list)
    for doc in (
        queries.read_table(spark, corpus_dir, "documents")
        .withColumn("keys", F.array(*shuffle_keys))
        .collect()
    ):
        n_tokens = len((doc.text or "").encode().split())
        samples_by_leaf[doc.lang, doc.source] += [
            (epoch, key, doc.doc_id, n_tokens) for epoch, key in enumerate(doc["keys"])
        ]

    with executed_plans(spark) as plans:
        mixed_rows = queries.source_mixture(spark, corpus_dir).collect()

    budgets = {(row.lang, row.source): row.budget_tokens for row in mixed_rows}
    for leaf, budget in budgets.items():
        selected = sorted(
            (r.epoch, r.shuffle_key, r.doc_id, r.n_tokens)
            for r in mixed_rows
            if (r.lang, r.source) == leaf
        )
        deviations = [
            abs(total - budget)
            for total in accumulate(
                (sample[3] for sample in sorted(samples_by_leaf[leaf])), initial=0
            )
        ]
        assert selected == sorted(samples_by_leaf[leaf])[: len(selected)]
        assert deviations[len(selected)] == min(deviations)
    corpus_tokens = (
        sum(sample[3] for samples in samples_by_leaf.values() for sample in samples) / 2
    )
    for domain, weight in queries.MIXING_TREE[0].weights.items():
        leaves = {(row.lang, row.source) for row in mixed_rows if row.domain == domain}
        assert sum(map(budgets.get, leaves)) / corpus_tokens == pytest.approx(
            weight, abs=0.005
        )
    assert_plans_scale(plans)
    assert not [plan for plan in plans if "Python" in plan or "Arrow" in plan]


@pytest.mark.usefixtures("without_broadcasts")
def test_oversized_budget_selects_every_eligible_row_in_every_epoch(spark):
    rows = [
        (None, None, None, "a b"),
        (1, "web", "big", None),
        *[(2, "web", "big", "c")] * 2,
        (3, "spam", "ads", "d"),
    ]
    docs = create_df(
        spark, "doc_id bigint, domain string, source string, text string", rows
    )
    docs = with_conflicting_columns(docs, "leaf", "epoch")
    mixture = Mixture(TREE, total_tokens=999, max_epochs=2)

    mixed_df = mix(docs, mixture).select("epoch", "doc_id", "leaf")

    assert collect_sorted_rows(mixed_df) == [
        (epoch, doc_id, "mine") for epoch in range(2) for doc_id in (None, 1, 2, 2)
    ]
    assert mix(docs.limit(0), mixture).isEmpty()
