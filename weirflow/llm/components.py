"""Grouping of linked items into near-duplicate classes using connected components.

Exact duplicates collapse into one item. A task emits each linked item once, with its linked row count and the
smallest ID reachable within that task, so task output scales with the number of items rather than pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.operators.lookup import lookup
from weirflow.workspace import materialize

LINK_SUMMARY_SCHEMA = "item bigint, id bigint, linked_rows bigint, reaches bigint"


def deduplicate_by_fingerprint(df: DataFrame, *content_cols: str) -> DataFrame:
    """Materialize one row per non-null ``fingerprint``.

    Each row has an ``item`` number, a ``copies`` count, and the smallest ``id`` with its ``content_cols``.
    """
    deduplicated_df = (
        df.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.min_by(F.struct("id", *content_cols), "id").alias("first"),
            F.count("*").alias("copies"),
        )
    )
    items_df = deduplicated_df.select(
        "fingerprint",
        F.monotonically_increasing_id().alias("item"),
        "copies",
        "first.*",
    )
    return materialize(items_df, "distinct")


def summarize_links(
    items: pa.RecordBatch | pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Aggregate pairs of indices into ``items`` to ``LINK_SUMMARY_SCHEMA`` rows. Each pair must appear only once."""
    item, ids, copies = (items[name].to_numpy() for name in ("item", "id", "copies"))
    link_counts = np.zeros(len(items), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = _find_local_roots(len(items), left, right)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    summary = pa.record_batch(
        {"item": item, "id": ids, "linked_rows": link_counts, "reaches": min_ids[roots]}
    )
    return summary.filter(link_counts > 0)


def assign_duplicate_classes(
    df: DataFrame, items_df: DataFrame, summaries_df: DataFrame
) -> DataFrame:
    """Return ``id``, ``n_links`` and ``class_id`` per row of ``df``, from its items and materialized link summaries."""
    link_counts_df = summaries_df.groupBy("item").agg(
        F.sum("linked_rows").alias("linked_rows")
    )
    roots_df = connected_components(summaries_df.select("id", "reaches")).toDF(
        "id", "root"
    )
    n_links = F.col("copies") - 1 + F.coalesce("linked_rows", F.lit(0))
    classes_df = (
        items_df.join(link_counts_df, "item", "left")
        .filter(n_links > 0)
        .join(roots_df, "id", "left")
        .select(
            "fingerprint",
            n_links.alias("n_links"),
            F.coalesce("root", "id").alias("class_id"),
        )
    )
    joined_df = lookup(
        df.select("id", "fingerprint"),
        materialize(classes_df, "classes"),
        ["fingerprint"],
    )
    return joined_df.select(
        "id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("class_id", "id").alias("class_id"),
    )


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Each iteration makes a node's smallest neighbour its parent and moves every edge one level up the resulting trees.
    The edge count never grows, path lengths halve, and high-degree nodes are only ever used as lookup keys.
    """

    def orient_edges(df: DataFrame) -> DataFrame:
        endpoints = df.columns
        return df.select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("lower")
        ).filter("node != lower")

    edges_df = orient_edges(pairs_df)
    while True:
        parents_df = materialize(
            edges_df.groupBy("node").agg(F.min("lower").alias("root")), "parents"
        )
        joined_df = lookup(edges_df, parents_df, ["node"])
        joined_df = lookup(
            joined_df,
            parents_df.toDF("lower", "lower_root"),
            ["lower"],
            keys_like=edges_df,
        )
        is_tree_edge = F.col("lower") == F.col("root")
        if joined_df.filter(~is_tree_edge | F.col("lower_root").isNotNull()).isEmpty():
            return parents_df
        upper_end = F.when(is_tree_edge, F.col("node")).otherwise(F.col("root"))
        next_edges_df = joined_df.select(
            upper_end.alias("upper_end"),
            F.coalesce("lower_root", "lower").alias("lower_end"),
        )
        edges_df = materialize(orient_edges(next_edges_df).distinct(), "edges")


def _find_local_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots
