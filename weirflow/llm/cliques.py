"""Detection of large near-duplicate groups without pairwise comparison.

Neither hashing nor clustering splits such a group, so it skews the same few buckets. However, all items close enough
to a common centre are linked to each other and form a clique, whose link counts follow from its size. Each candidate
is compared with its centre once. The choice of centre affects only how many comparisons are saved: any centre yields
valid links, and items outside the clique are compared within their buckets as usual.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirflow.llm.batches import materialize_in_small_batches
from weirflow.operators.lookup import lookup
from weirflow.sources.tables import create_empty_df
from weirflow.workspace import materialize

_CENTRE_SAMPLE_SIZE = 31
_MEMBER_COLUMNS = ("item", "id", "copies", "clique")
_MEMBER_SCHEMA = ", ".join(f"{name} bigint" for name in _MEMBER_COLUMNS)


def find_cliques(
    oversized_df: DataFrame,
    bucket_cols: Sequence[str],
    with_content: Callable[[DataFrame], DataFrame],
    compute_centre: Callable[[pa.Table], bytes],
    is_close: Callable[[pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Materialize one row per clique member, with ``item``, ``id``, ``copies`` and a negative ``clique`` ID.

    ``oversized_df`` has one row per item and oversized bucket, identified by ``bucket_cols``. ``with_content`` adds
    ``id``, ``copies`` and the content to compare to rows with an ``item``. ``compute_centre`` derives a centre from at
    most ``_CENTRE_SAMPLE_SIZE`` such rows of one candidate clique. ``is_close`` flags the rows that are close enough
    to their ``centre`` that any two of them must be linked.
    """
    if oversized_df.isEmpty():
        return create_empty_df(
            oversized_df.sparkSession, StructType.fromDDL(_MEMBER_SCHEMA)
        )

    def build_centre_row(sample: pa.Table) -> pa.Table:
        return pa.table(
            {
                "clique": sample["clique"][:1],
                "centre": [compute_centre(sample.sort_by("id"))],
            }
        )

    def filter_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(_MEMBER_COLUMNS).filter(is_close(batch))

    candidates_df = materialize(
        with_content(_assign_candidate_cliques(oversized_df, bucket_cols)),
        "crowd-contents",
    )
    id_hash = F.xxhash64("id")
    sample_df = candidates_df.groupBy(
        "clique", F.pmod(id_hash, F.lit(_CENTRE_SAMPLE_SIZE))
    ).agg(F.min_by(F.struct("*"), id_hash).alias("row"))
    centres_df = (
        sample_df.select("row.*")
        .groupBy("clique")
        .applyInArrow(build_centre_row, "clique bigint, centre binary")
    )
    members_df = lookup(
        candidates_df, materialize(centres_df, "centres"), ["clique"]
    ).mapInArrow(filter_members, _MEMBER_SCHEMA)
    return materialize_in_small_batches(members_df.distinct(), "cliques")


def summarize_clique_links(cliques_df: DataFrame) -> DataFrame:
    """Summarize the links within each clique, returning one row per member."""
    totals_df = cliques_df.groupBy("clique").agg(
        F.sum("copies").alias("all_rows"), F.min("id").alias("reaches")
    )
    members_df = lookup(cliques_df, materialize(totals_df, "clique-totals"), ["clique"])
    return members_df.select(
        "item",
        "id",
        (F.col("all_rows") - F.col("copies")).alias("linked_rows"),
        "reaches",
    )


def _assign_candidate_cliques(
    oversized_df: DataFrame, bucket_cols: Sequence[str]
) -> DataFrame:
    """Assign each item a candidate ``clique``, identified by a leader item.

    Among the items in any of its buckets, the leader is the one that appears in the most oversized buckets. It is
    representative of its group, so nearly all of the group's items share a bucket with it.
    """
    item_buckets_df = oversized_df.groupBy("item").agg(
        F.collect_list(F.struct(*bucket_cols)).alias("buckets")
    )
    rank_key = F.struct(F.size("buckets").alias("buckets"), "item").alias("standing")
    members_df = materialize(
        item_buckets_df.select("item", rank_key, F.inline("buckets")), "crowded"
    )
    leaders_df = materialize(
        members_df.groupBy(*bucket_cols).agg(F.max("standing").alias("leader")),
        "leaders",
    )
    clique_id = (-1 - F.max("leader")["item"]).alias("clique")
    return materialize(
        lookup(members_df, leaders_df, bucket_cols).groupBy("item").agg(clique_id),
        "crowds",
    )
