"""Allow or block URLs using explicit rules, falling back to boosted trees over lexical features.

Parsing, feature extraction and tree inference are all implemented as column expressions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.functions.evaluation import with_columns_evaluated_once, bind_once
from weirflow.llm.boosted_trees import BoostedTrees
from weirflow.llm.columns import hash_sample, restore_input_row, pack_input_row
from weirflow.operators.lookup import lookup
from weirflow.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SUFFIX_FEATURES = ("suffix_share", "suffix_block_rate")
# Pseudo-count that smooths each suffix's block rate towards the overall rate, so rare suffixes cannot leak labels.
_PRIOR_URLS = 20


@dataclass(frozen=True)
class UrlRule:
    """A rule that assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """The rule as it is written, such as ``example.com/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees and the host suffix statistics that supply two of their features."""

    trees: BoostedTrees
    suffixes: DataFrame
    block_rate: float


def apply_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` with its ``rule_verdict`` (null if none matches).

    Ties go to the rule listed first. A ``url`` that is null or lacks ``://`` has an empty host and path.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.array(F.lit(rule.name), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    with_rules = _parse_urls(pack_input_row(urls, "url")).withColumns(
        {"rule": best_match[0], "rule_verdict": best_match[1]}
    )
    return restore_input_row(with_rules, "host", "path", "rule", "rule_verdict")


def label_by_host_terms(urls: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Generate weak labels for use when no better ones are available.

    A ``url`` is ``blocked`` if its host contains a word in ``terms``. URLs without a host are dropped.
    """
    hosts = _parse_urls(urls.select("url")).filter("host != ''")
    blocked_terms = F.lit(list(terms)).cast("array<string>")
    return hosts.select(
        "url",
        F.arrays_overlap(F.split("host", "[^a-z]+"), blocked_terms).alias("blocked"),
    )


def train_url_model(labelled: DataFrame, max_training_rows: int = 50_000) -> UrlModel:
    """Train a model on ``url`` and the boolean label ``blocked``, ignoring unlabelled rows.

    Suffix statistics cover all rows; the trees are fitted to a hash sample of ``max_training_rows``.
    """
    examples = _parse_urls(
        labelled.select("url", F.col("blocked").cast("int")).filter(
            "blocked IS NOT NULL"
        )
    )
    counts = examples.groupBy("suffix").agg(
        F.count("*").alias("urls"), F.sum("blocked").alias("blocked")
    )
    counts = materialize(counts, "suffixes")
    num_urls, num_blocked = counts.agg(F.sum("urls"), F.sum("blocked")).first()
    block_rate = num_blocked / num_urls if num_urls else 0.0
    suffix_stats = counts.select(
        "suffix",
        (F.col("urls") / (num_urls or 1)).alias("suffix_share"),
        (
            (F.col("blocked") + _PRIOR_URLS * block_rate)
            / (F.col("urls") + _PRIOR_URLS)
        ).alias("suffix_block_rate"),
    )
    feature_names = [*_lexical_features(), *_SUFFIX_FEATURES]
    sample = _with_features(
        hash_sample(examples, max_training_rows, "url", "blocked"),
        suffix_stats,
        block_rate,
    )
    training_data = np.column_stack(
        [
            column.to_numpy()
            for column in sample.select(*feature_names, "blocked").toArrow().columns
        ]
    )
    training_data = training_data[np.lexsort(training_data.T)]
    return UrlModel(
        BoostedTrees.fit(feature_names, training_data[:, :-1], training_data[:, -1]),
        suffix_stats,
        block_rate,
    )


def classify_urls(
    urls: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, the model's ``block_score`` and the ``verdict`` to every row.

    A URL with no matching rule is blocked if its score exceeds ``threshold``, so a model trained on no labels allows
    it. A null URL is scored as an empty string. Rows are classified independently, including duplicates. Other
    columns pass through unless an output column has the same name.
    """
    with_rules = _parse_urls(apply_rules(pack_input_row(urls, "url"), rules))
    scored = _with_features(with_rules, model.suffixes, model.block_rate)
    scored = with_columns_evaluated_once(scored, block_score=model.trees.probability())
    verdict = F.coalesce(
        "rule_verdict", F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    )
    return restore_input_row(
        scored.withColumn("verdict", verdict),
        "host",
        "path",
        "rule",
        "verdict",
        "block_score",
    )


def _parse_urls(urls: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    suffix = F.substring_index(F.substring_index(host, ".", -1), ":", 1)
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    return urls.withColumns({"url": url, "host": host, "path": path, "suffix": suffix})


def _with_features(
    parsed: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    enriched = lookup(parsed, suffix_stats, ["suffix"]).fillna(
        {"suffix_share": 0.0, "suffix_block_rate": block_rate}
    )
    return with_columns_evaluated_once(
        enriched,
        **{name: value.cast("double") for name, value in _lexical_features().items()},
    )


def _lexical_features() -> dict[str, Column]:
    url, host, path = map(F.col, ("url", "host", "path"))
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": F.regexp_count(host, F.lit(r"[^.]+")),
        "path_depth": F.regexp_count(path, F.lit(r"[^/]+")),
        "host_hyphens": F.regexp_count(host, F.lit("-")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]"))
        / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url),
        "parameters": F.regexp_count(query, F.lit("[^&]+")),
        "tracking_parameters": F.regexp_count(query, F.lit("(^|&)utm_")),
        "extension_length": F.length(F.regexp_extract(path, r"\.([^./]*)$", 1)),
    }


def _entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy in bits."""

    def add_entropy_term(total: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return total - bind_once(probability, lambda p: p * F.log2(p))

    return F.aggregate(
        F.array_remove(F.array_distinct(F.split(text, "")), ""),
        F.lit(0.0),
        add_entropy_term,
    )
