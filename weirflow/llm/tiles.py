"""Partition the pairwise comparisons in an oversized bucket into bounded-size tiles without dropping any.

Members of a clique are already known to be linked. A bucket's largest clique therefore gets dedicated blocks, which
are compared with the other members' blocks but not with each other.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.operators.lookup import broadcast_if_small, lookup
from weirflow.workspace import materialize


def with_block(
    members: DataFrame,
    bucket: Sequence[str],
    cliques: DataFrame,
    identity: str,
    load: Column,
) -> DataFrame:
    """Hash each member into a ``block`` of its bucket, to be compared with the first ``partners`` blocks.

    The ``blocks`` column is the number of blocks the bucket needs (usually one), and ``load`` is the fraction of a
    block that a member occupies. Also adds ``clique``, which defaults to the item id for members not in ``cliques``.
    """
    joined = members.join(
        broadcast_if_small(cliques.select("item", "clique")), "item", "left"
    )
    joined = lookup(
        joined, _find_largest_cliques(joined, bucket, load), bucket, keys_like=members
    )
    blocks = F.col("blocks")
    member_hash = F.xxhash64(identity)
    in_largest_clique = F.col("clique") == F.col("largest_clique")
    open_blocks = F.coalesce("open_blocks", blocks)
    assignments = {
        "block": F.when(
            in_largest_clique, open_blocks + F.pmod(member_hash, blocks)
        ).otherwise(F.pmod(member_hash, open_blocks)),
        "partners": F.when(in_largest_clique, open_blocks).otherwise(
            F.zeroifnull("open_blocks") + blocks
        ),
        "clique": F.coalesce("clique", "item"),
    }
    return joined.withColumns(assignments).drop(
        "blocks", "open_blocks", "largest_clique"
    )


def into_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to one ``tile`` for each pairing of its block with a partner block.

    ``side`` is 0 when a block is paired with itself, and -1 or 1 otherwise.
    """
    block = F.col("block")
    other_block = F.col("other")
    tile = F.greatest(block, other_block) * F.greatest(block, other_block) + F.least(
        block, other_block
    )
    return (
        members.filter("partners > 0")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .withColumns({"tile": tile, "side": F.signum(block - other_block).cast("int")})
        .drop("block", "partners", "other")
    )


def should_compare(left_sides: np.ndarray, right_sides: np.ndarray) -> np.ndarray:
    """Return whether to compare each pair in this tile. Same-block pairs are compared only in that block's own tile."""
    return left_sides == -right_sides


def _find_largest_cliques(
    members: DataFrame, bucket: Sequence[str], load: Column
) -> DataFrame:
    """Find each oversized bucket's ``largest_clique``, if any, and the ``open_blocks`` its other members need."""
    clique_loads = (
        members.filter("blocks > 1")
        .groupBy(*bucket, "clique")
        .agg(F.sum(load).alias("load"))
    )
    largest = F.max(F.when(F.col("clique").isNotNull(), F.struct("load", "clique")))
    largest_cliques = clique_loads.groupBy(*bucket).agg(
        largest["clique"].alias("largest_clique"),
        F.ceil(F.sum("load") - largest["load"]).alias("open_blocks"),
    )
    return materialize(
        largest_cliques.filter("largest_clique IS NOT NULL"), "largest-cliques"
    )
