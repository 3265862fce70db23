"""Weighted source mixing that allocates a token budget over a hierarchy such as domain, language, source.

Only DataFrame functions are used. The texts are never grouped: each leaf's selection is reduced to a number of
full epochs and a shuffle key cutoff for the final partial epoch, which are looked up for every row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirflow.llm.columns import restore_input_row, pack_input_row, words_of
from weirflow.llm.prefix_sums import with_exclusive_prefix_sum
from weirflow.operators.lookup import lookup
from weirflow.workspace import materialize


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: the values of ``column``, each weighted relative to its siblings.

    Null and unlisted values get ``default_weight``. A weight of 0 excludes the branch.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self) -> None:
        if min([self.default_weight, *self.weights.values()]) < 0:
            raise ValueError(f"The weights of {self.column} must not be negative.")

    def weight(self, value: Column) -> Column:
        """Return the weight of the node named ``value``."""
        entries = chain.from_iterable(
            (F.lit(name), F.lit(float(weight))) for name, weight in self.weights.items()
        )
        weight_map = F.create_map(*entries).cast("map<string, double>")
        return F.coalesce(
            F.try_element_at(weight_map, value.cast("string")),
            F.lit(float(self.default_weight)),
        )


@dataclass(frozen=True)
class Mixture:
    """The levels of the hierarchy, from the root's children to the leaves, and the token budget to sample.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus token count. No document is
    sampled more than ``max_epochs`` times, even if the budget is not reached as a result.
    """

    levels: Sequence[Level]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def mix(docs: DataFrame, mixture: Mixture, tokens: Column | None = None) -> DataFrame:
    """Return one row per sampled document and ``epoch``, with its ``n_tokens`` and its leaf's ``budget_tokens``.

    Each epoch orders a leaf's documents by the seeded hash ``shuffle_key``. From the concatenated epochs, the
    leaf contributes the prefix of whole documents whose token count is closest to its budget.

    ``tokens`` is a document's token count. It defaults to the word count of ``text``, and null is treated as zero.
    Documents with no tokens are sampled like any other and use no budget. Null is a separate node at every level.
    Rows with the same ``doc_id``, including null, share a shuffle key and are selected or dropped together. Empty
    input produces no rows. Other columns pass through, unless an output column has the same name.
    """
    leaf = F.struct(*(level.column for level in mixture.levels)).alias("leaf")
    n_tokens = (
        F.size(words_of(F.col("text")))
        if tokens is None
        else F.coalesce(tokens, F.lit(0))
    )
    packed_docs = pack_input_row(
        docs, "doc_id", leaf, n_tokens.cast("bigint").alias("n_tokens")
    )
    token_counts = materialize(
        packed_docs.select("doc_id", "leaf", "n_tokens"), "token-counts"
    )
    budgets = materialize(allocate_leaf_budgets(token_counts, mixture), "budgets")
    plan = materialize(
        budgets.join(
            _compute_epoch_cutoffs(token_counts, budgets, mixture.seed), "leaf", "left"
        ),
        "mixing-plan",
    )

    whole_epochs = F.col("whole_epochs")
    in_partial_epoch = F.coalesce(
        _shuffle_key(mixture.seed, whole_epochs) <= F.col("cut_off"), F.lit(False)
    )
    n_epochs = whole_epochs + in_partial_epoch.cast("int")
    epochs = F.explode(F.when(n_epochs > 0, F.sequence(F.lit(0), n_epochs - 1)))
    sampled_docs = lookup(
        packed_docs, plan, ["leaf"], keys_like=token_counts
    ).withColumn("epoch", epochs)
    keyed_docs = sampled_docs.withColumn(
        "shuffle_key", _shuffle_key(mixture.seed, F.col("epoch"))
    )
    return restore_input_row(
        keyed_docs, "epoch", "shuffle_key", "n_tokens", "budget_tokens"
    )


def allocate_leaf_budgets(token_counts: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each leaf's document count, token count, budget and ``whole_epochs`` from ``leaf`` and ``n_tokens``.

    A node's capacity is the total capacity of its leaves. Any allocation above that is redistributed to its siblings
    by weight. Only the excess that they cannot absorb is redistributed to the parent's siblings.
    """
    leaf_totals = token_counts.groupBy("leaf").agg(
        F.count("*").alias("leaf_docs"), F.sum("n_tokens").alias("leaf_tokens")
    )
    weights = [level.weight(F.col("leaf")[level.column]) for level in mixture.levels]
    is_included = reduce(and_, (weight > 0 for weight in weights))
    capacity = F.when(is_included, F.col("leaf_tokens") * mixture.max_epochs).otherwise(
        0
    )
    leaves = materialize(leaf_totals.withColumn("supply", capacity), "leaves")

    def build_node_path(depth: int) -> Column:
        names = (
            F.col("leaf")[level.column].cast("string")
            for level in mixture.levels[:depth]
        )
        return F.array(F.lit("root"), *names)

    total_budget, budgets = mixture.total_tokens, None
    if total_budget is None:
        total_budget = mixture.corpus_share * (
            leaves.agg(F.sum("leaf_tokens")).first()[0] or 0
        )
    for depth, weight in enumerate(weights, 1):
        children = (
            leaves.filter("supply > 0")
            .groupBy(
                build_node_path(depth - 1).alias("parent"),
                build_node_path(depth).alias("node"),
            )
            .agg(F.sum("supply").alias("supply"), F.max(weight).alias("weight"))
        )
        if budgets is None:
            budgets = _allocate_sibling_budgets(
                children.withColumn("budget", F.lit(float(total_budget)))
            )
        else:
            budgets = _allocate_sibling_budgets(
                children.join(budgets.withColumnRenamed("node", "parent"), "parent")
            )
    leaf_budgets = leaves.withColumn("node", build_node_path(len(weights))).join(
        budgets, "node", "left"
    )
    budget = F.coalesce(F.round(F.round("budget", 3)).cast("bigint"), F.lit(0)).alias(
        "budget_tokens"
    )
    whole_epochs = F.expr("int(budget_tokens div greatest(leaf_tokens, 1))")
    return leaf_budgets.select("leaf", "leaf_docs", "leaf_tokens", budget).withColumn(
        "whole_epochs", whole_epochs
    )


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's budget by water-filling: siblings get equal tokens per unit weight, up to their capacity."""
    ascending_window = Window.partitionBy("parent").orderBy(
        F.col("supply") / F.col("weight"), "node"
    )
    descending_window = Window.partitionBy("parent").orderBy(
        (F.col("supply") / F.col("weight")).desc(), F.desc("node")
    )
    preceding_capacity = F.sum("supply").over(ascending_window) - F.col("supply")
    rates = children.withColumn(
        "rate",
        (F.col("budget") - preceding_capacity)
        / F.sum("weight").over(descending_window),
    )
    allocation = F.max("rate").over(Window.partitionBy("parent")) * F.col("weight")
    return rates.select(
        "node", F.least(allocation, F.col("supply").cast("double")).alias("budget")
    )


def _shuffle_key(seed: int, epoch: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch, "doc_id")


def _compute_epoch_cutoffs(
    token_counts: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return the largest ``shuffle_key`` included in each leaf's final partial epoch."""
    remaining_budget = F.col("budget_tokens") - F.col("whole_epochs") * F.col(
        "leaf_tokens"
    )
    candidate_docs = lookup(token_counts, budgets, ["leaf"]).filter(
        remaining_budget > 0
    )
    keyed_docs = candidate_docs.withColumn(
        "shuffle_key", _shuffle_key(seed, F.col("whole_epochs"))
    )
    running_totals = with_exclusive_prefix_sum(
        keyed_docs, "leaf", "leaf_docs", ["shuffle_key", "n_tokens"], F.col("n_tokens")
    )
    selected_docs = running_totals.filter(
        2 * F.col("total_before") + F.col("n_tokens") <= 2 * remaining_budget
    )
    return selected_docs.groupBy("leaf").agg(F.max("shuffle_key").alias("cut_off"))
