"""Tests for URL filtering rules and the boosted trees classifier. All URLs are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, create_df, collect_sorted_rows
from weirflow.llm import queries, sql
from weirflow.llm.boosted_trees import BoostedTrees
from weirflow.llm.url_filter import classify_urls, train_url_model
from weirflow.workspace import materialize


def test_rules_match_sql_and_model_classifies_unmatched_urls(spark, corpus_dir, corpus):
    verdicts_df = materialize(queries.url_verdicts(spark, corpus_dir))

    rule_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict"))
    assert_matches_sql(
        verdicts_df.drop("block_score").withColumn("verdict", rule_verdict),
        corpus,
        sql.URL_RULE_MATCHES,
    )
    for verdict, score in collect_sorted_rows(
        verdicts_df.filter("rule IS NULL").select("verdict", "block_score")
    ):
        assert verdict == ("block" if score > 0.5 else "allow")


def test_classifies_unseen_urls_by_lexical_features(spark):
    rng = random.Random(1)

    def make_labelled_url():
        number = rng.randrange(10**9)
        return rng.choice(
            [
                (f"https://site{number % 99}.org/articles/on-rivers", False),
                (f"https://news.site{number % 999}.com/today.html?page=2", False),
                (f"http://{number:x}.com/{number}?a=1&b={number}&c=3&utm_id=4", True),
                (f"https://site{number % 99}.top/articles/on-rivers", True),
            ]
        )

    train_df, test_df = (
        create_df(
            spark,
            "url string, blocked boolean",
            [make_labelled_url() for _ in range(400)],
        )
        for _ in "ab"
    )

    classified_df = classify_urls(
        test_df, [], train_url_model(train_df, max_training_rows=300)
    )

    assert collect_sorted_rows(
        classified_df.select("blocked", "verdict").distinct()
    ) == [(False, "allow"), (True, "block")]


def test_without_labels_only_rules_block_and_other_columns_pass_through(spark):
    unlabelled_df = create_df(
        spark, "url string, blocked boolean", [("x://a.org/", None)]
    )
    urls = [
        (None,),
        ("x://a.net/es/",),
        ("x://a.net/es/",),
        ("x://b.org/" + "é" * 50_000,),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, "url string", urls), "suffix", "host"
    )
    model = train_url_model(unlabelled_df)

    classified_df = classify_urls(pages_df, queries.URL_RULES, model).select(
        F.isnull("url"), "host", "verdict", "suffix"
    )

    blocked_row = (False, "a.net", "block", "mine")
    assert collect_sorted_rows(classified_df) == [
        blocked_row,
        blocked_row,
        (False, "b.org", "allow", "mine"),
        (True, "", "allow", "mine"),
    ]
    assert classify_urls(pages_df.limit(0), queries.URL_RULES, model).isEmpty()


def test_boosted_trees_learn_feature_interaction_probabilities(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(2, size=(20_000, 2)).astype(float)
    true_rates = {(0.0, 0.0): 0.1, (0.0, 1.0): 0.8, (1.0, 0.0): 0.6, (1.0, 1.0): 0.2}
    labels = rng.random(len(features)) < [true_rates[tuple(row)] for row in features]

    model = BoostedTrees.fit(["a", "b"], features, labels.astype(float))

    predictions_df = create_df(spark, "a double, b double", true_rates).withColumn(
        "rate", model.probability()
    )
    assert collect_sorted_rows(predictions_df) == [
        (*key, pytest.approx(rate, abs=0.02)) for key, rate in true_rates.items()
    ]
