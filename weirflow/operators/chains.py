"""Resolve the root of each parent-child chain by pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.workspace import materialize


def resolve_chain_origins(nodes_df: DataFrame) -> DataFrame:
    """Return each node with the ``origin`` of its chain's root and its 1-based ``depth`` in the chain.

    ``nodes_df`` has a unique ``node``, its ``parent`` (null for a root) and an ``origin``; other
    columns pass through. Chains must have no branches or cycles. Each iteration joins every unresolved
    node to its current parent and adopts that parent's pointer, so a chain of n nodes takes log2(n)
    iterations, and no two nodes ever share a join key.
    """
    pending_df = materialize(
        nodes_df.withColumn("depth", F.lit(1).cast("bigint")), "chains"
    )
    has_parent = F.col("parent").isNotNull()
    resolved_df = pending_df.filter(~has_parent)
    pending_df = pending_df.filter(has_parent)
    while not pending_df.isEmpty():
        ancestors_df = resolved_df.unionByName(pending_df).select(
            F.struct("node", "parent", "origin", "depth").alias("_up")
        )
        ancestor = F.col("_up")
        updated_df = pending_df.join(
            ancestors_df, F.col("parent") == ancestor["node"]
        ).withColumns(
            {
                "parent": ancestor["parent"],
                "origin": ancestor["origin"],
                "depth": F.col("depth") + ancestor["depth"],
            }
        )
        materialized_df = materialize(updated_df.drop("_up"), "chains")
        resolved_df = resolved_df.unionByName(materialized_df.filter(~has_parent))
        pending_df = materialized_df.filter(has_parent)
    return resolved_df.drop("parent")
