"""Near-duplicate detection for embeddings, using range search over a robust-pruned proximity graph.

Exact duplicates are removed first. Each remaining vector is assigned to its few nearest clusters, a graph is built per
cluster shard, and each vector's adjacency lists are merged across shards. Every vector is then queried in each of its
clusters, and candidate pairs are verified in double precision. Recall is audited on a sample against a brute-force
search over all vectors. If the sample has too few links for a reliable estimate, a separate search must also find
synthetic neighbors placed at the similarity threshold. If recall is too low, the search is retried with more overlap
and a wider beam. A dense group of near duplicates that overflows its clusters is handled as a clique, which avoids
pairwise search among its members.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.llm.batches import (
    lengths_to_offsets,
    build_list_array,
    list_array_to_matrix,
    matrix_to_list_array,
    find_run_offsets,
)
from weirflow.llm.cliques import summarize_clique_links, find_cliques
from weirflow.llm.columns import hash_sample
from weirflow.llm.components import (
    LINK_SUMMARY_SCHEMA,
    deduplicate_by_fingerprint,
    assign_duplicate_classes,
    summarize_links,
)
from weirflow.llm.tiles import should_compare, into_tiles, with_block
from weirflow.llm.vector_cells import (
    train_codebooks,
    find_nearest_cells,
    resize_vectors,
)
from weirflow.llm.vector_graph import ProximityGraph, pair_similarities
from weirflow.operators.lookup import broadcast_if_small, lookup
from weirflow.session import get_parallelism
from weirflow.workspace import materialize, working_scope

_ATTEMPTS = 4
_FLOAT32_TOLERANCE = 1e-4
_FLOAT64_TOLERANCE = 1e-9
_CELL_KEYS = ("group", "cell")
# Offset synthetic item IDs past all real ones. Negative IDs would collide with clique IDs.
_DECOY_ITEMS = 1 << 62


class LowRecallError(RuntimeError):
    """Raised when recall against brute force is still below the target after the last attempt."""


@dataclass(frozen=True)
class GraphSearchConfig:
    """Similarity threshold, index parameters and recall audit settings for near-duplicate search.

    One cluster is created per ``cell_vectors`` vectors, and each vector is assigned to ``overlap`` clusters. A cluster
    larger than ``shard_vectors`` is split into shards, and its vectors are queried against every shard. Clusters are
    trained on ``sample_vectors`` vectors, the first ``audit_vectors`` of which are used to audit recall. If fewer than
    ``min_linked_probes`` of those have a link, ``audit_vectors`` synthetic neighbors are audited as well.
    """

    min_cosine: float = 0.98
    target_recall: float = 0.98
    cell_vectors: int = 400
    overlap: int = 3
    shard_vectors: int = 2500
    degree: int = 12
    beam: int = 16
    alpha: float = 1.2
    sample_vectors: int = 4096
    audit_vectors: int = 2048
    min_linked_probes: int = 200

    @property
    def reach(self) -> float:
        """The cosine of twice the threshold angle. Range search expands this far to bridge gaps in the graph."""
        return (
            math.cos(min(2 * math.acos(self.min_cosine), math.pi)) - _FLOAT32_TOLERANCE
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: GraphSearchConfig = GraphSearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` for every input row.

    Two rows are linked only if they have the same ``label``, the same ``embedding`` length and a cosine similarity of
    at least ``min_cosine``. ``component_id`` is the smallest ID in the connected component. A row with a null ID or
    label, or whose vector is null, empty, zero or has a null or non-finite element, has no links and is kept. Repeated
    rows count as duplicates of each other. Other columns are ignored. The reported recall is the lower of the recall on
    sampled vectors and on synthetic neighbors, or null if neither has any true links.
    """
    fingerprinted_df = _with_fingerprints(embeddings)
    items_df = deduplicate_by_fingerprint(fingerprinted_df, "kind", "vector")
    groups_df = items_df.groupBy("kind").agg(
        F.ceil(F.count("*") / config.cell_vectors).alias("n_cells")
    )
    groups_df = materialize(
        groups_df.withColumn("group", F.monotonically_increasing_id()), "labels"
    )
    points_df = lookup(items_df, groups_df, ["kind"]).select(
        "item", "id", "copies", "group", "n_cells", "vector"
    )

    sample = hash_sample(points_df, config.sample_vectors, "id", "vector").toArrow()
    probes = sample.slice(0, config.audit_vectors)
    exact_counts = _count_exact_neighbors(points_df, probes, config.min_cosine)
    codebooks = _train_codebooks(sample, config.reach)
    augmented_df, synthetic_counts = points_df, {}
    if len(exact_counts) < config.min_linked_probes:
        synthetic_df = _make_synthetic_neighbors(points_df, config)
        augmented_df = points_df.unionByName(synthetic_df)
        synthetic_counts = _count_exact_neighbors(
            augmented_df, synthetic_df.toArrow(), config.min_cosine
        )
    for _ in range(_ATTEMPTS):
        links = materialize(_find_links(points_df, codebooks, config), "links")
        recalls = [_mean_recall(links, exact_counts)] if exact_counts else []
        if synthetic_counts:
            # Search with synthetic neighbors separately, because they could merge otherwise disconnected components.
            with working_scope():
                recalls.append(
                    _mean_recall(
                        _find_links(augmented_df, codebooks, config), synthetic_counts
                    )
                )
        recall = min(recalls, default=None)
        if recall is None or recall >= config.target_recall:
            classes_df = assign_duplicate_classes(
                fingerprinted_df, items_df, links
            ).toDF("vec_id", "n_links", "component_id")
            is_canonical = F.col("vec_id").eqNullSafe(F.col("component_id"))
            return classes_df.withColumns(
                {"kept": is_canonical, "audited_recall": F.lit(recall).cast("double")}
            )
        config = replace(
            config,
            overlap=2 * config.overlap,
            beam=2 * config.beam,
            degree=config.degree + 4,
        )
    raise LowRecallError(
        f"The audit found a recall of {recall:.3f}, below the target of {config.target_recall}."
    )


def _with_fingerprints(embeddings: DataFrame) -> DataFrame:
    """Return all rows with a ``fingerprint`` (null for invalid rows) and the blocking key ``kind``."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        is_finite
        & F.exists(vector, lambda value: value != 0)
        & F.isnotnull("label")
        & F.isnotnull("vec_id")
    )
    return embeddings.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.when(
            is_valid, F.array(F.xxhash64("label", vector), F.xxhash64(vector, "label"))
        ).alias("fingerprint"),
        F.struct("label", F.size(vector).alias("dimensions")).alias("kind"),
        vector.alias("vector"),
    )


def _find_links(
    points_df: DataFrame, codebooks: np.ndarray, config: GraphSearchConfig
) -> DataFrame:
    num_partitions = get_parallelism(points_df.sparkSession)
    assigned_schema = f"{points_df.schema.toDDL()}, cells array<bigint>"
    assigned_df = points_df.mapInArrow(
        partial(_place, codebooks, config.overlap), assigned_schema
    )
    assigned_df = materialize(assigned_df, "placed")
    members_df = assigned_df.withColumn("cell", F.explode("cells"))
    block_counts_df = members_df.groupBy(*_CELL_KEYS).agg(
        F.ceil(F.count("*") / config.shard_vectors).alias("blocks")
    )
    members_df = lookup(members_df, materialize(block_counts_df, "cells"), _CELL_KEYS)
    cliques_df = _find_cosine_cliques(
        assigned_df, members_df.filter("blocks > 1"), config.min_cosine
    )
    members_df = with_block(
        members_df, _CELL_KEYS, cliques_df, "vector", F.lit(1 / config.shard_vectors)
    )

    def build_adjacency(shard: pa.Table) -> pa.Table:
        return _build_shard(shard.sort_by("id"), config)

    def find_tile_links(tile: pa.Table) -> pa.Table:
        return _search_tile(tile.sort_by("id"), config)

    shard_keys = (*_CELL_KEYS, "block")
    tile_keys = (*_CELL_KEYS, "tile")
    adjacency_df = (
        members_df.repartition(num_partitions, *shard_keys)
        .groupBy(*shard_keys)
        .applyInArrow(build_adjacency, "item bigint, neighbours array<bigint>")
        .groupBy("item")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias(
                "neighbours"
            )
        )
    )
    tiled_df = into_tiles(members_df.join(adjacency_df, "item"))
    links = (
        tiled_df.repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(find_tile_links, LINK_SUMMARY_SCHEMA)
    )
    return links.unionByName(summarize_clique_links(cliques_df))


def _find_cosine_cliques(
    points_df: DataFrame, oversized_cells_df: DataFrame, min_cosine: float
) -> DataFrame:
    def with_vector(items_df: DataFrame) -> DataFrame:
        return points_df.select("item", "id", "copies", "group", "vector").join(
            broadcast_if_small(items_df), "item"
        )

    estimate_centre = partial(_estimate_clique_centre, min_cosine)
    is_near_centre = partial(_is_near_centre, min_cosine)
    return find_cliques(
        oversized_cells_df, _CELL_KEYS, with_vector, estimate_centre, is_near_centre
    )


def _estimate_clique_centre(min_cosine: float, sample: pa.Table) -> bytes:
    """Return the normalized mean of the highest-degree vector in ``sample`` and its neighbors."""
    vectors = _to_unit_vectors(sample)
    is_link = (vectors @ vectors.T >= max(min_cosine, 0)) | np.eye(
        len(vectors), dtype=bool
    )
    vector_sum = vectors[is_link[is_link.sum(axis=1).argmax()]].sum(axis=0)
    return (vector_sum / np.linalg.norm(vector_sum)).tobytes()


def _is_near_centre(min_cosine: float, points: pa.RecordBatch) -> np.ndarray:
    """Flag vectors within half the threshold angle of their centre, which guarantees they are pairwise linked."""
    cosines = np.empty(len(points))
    for _, group in _iter_groups(
        points.append_column("row", pa.array(np.arange(len(points))))
    ):
        centres = np.frombuffer(b"".join(group["centre"].to_pylist())).reshape(
            len(group), -1
        )
        cosines[group["row"].to_numpy()] = (_to_unit_vectors(group) * centres).sum(
            axis=1
        )
    return cosines > math.cos(math.acos(min_cosine) / 2) + _FLOAT64_TOLERANCE


def _to_unit_vectors(points: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = list_array_to_matrix(points["vector"])
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _iter_groups(
    points: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    points = points.sort_by("group")
    group_ids = points["group"].to_numpy()
    for start, stop in pairwise(find_run_offsets(group_ids)):
        yield int(group_ids[start]), points.slice(start, stop - start)


def _train_codebooks(sample: pa.Table, duplicate_threshold: float) -> np.ndarray:
    dimensions = pc.max(pc.list_value_length(sample["vector"])).as_py() or 1
    vectors = np.ones((max(len(sample), 1), dimensions))
    for _, group in _iter_groups(
        sample.append_column("row", pa.array(np.arange(len(sample))))
    ):
        vectors[group["row"].to_numpy()] = resize_vectors(
            _to_unit_vectors(group), dimensions
        )
    return train_codebooks(vectors, duplicate_threshold)


def _place(
    codebooks: np.ndarray, overlap: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, group in _iter_groups(batch):
            cells = find_nearest_cells(
                _to_unit_vectors(group), codebooks, group["n_cells"][0].as_py(), overlap
            )
            yield group.append_column("cells", matrix_to_list_array(cells))


def _build_shard(shard: pa.Table, config: GraphSearchConfig) -> pa.Table:
    graph = ProximityGraph.build(
        _to_unit_vectors(shard), config.degree, config.beam, config.alpha
    )
    items = shard["item"].to_numpy()
    is_edge = graph.adjacency < graph.size
    neighbors = build_list_array(
        items[graph.adjacency[is_edge]], lengths_to_offsets(is_edge.sum(axis=1))
    )
    return pa.table({"item": items, "neighbours": neighbors})


def _merge_shard_graphs(shard: pa.Table) -> ProximityGraph:
    """Build the subgraph induced by this shard's vectors, using edges from all shards."""
    targets = pc.index_in(
        pc.list_flatten(shard["neighbours"]), shard["item"].combine_chunks()
    ).fill_null(len(shard))
    degrees = pc.list_value_length(shard["neighbours"]).to_numpy()
    adjacency = np.full((len(shard), max(degrees.max(), 1)), len(shard))
    adjacency[np.arange(adjacency.shape[1]) < degrees[:, None]] = targets.to_numpy()
    adjacency.sort(axis=1)
    return ProximityGraph(
        _to_unit_vectors(shard),
        adjacency[:, : max((adjacency < len(shard)).sum(axis=1).max(), 1)],
    )


def _search_tile(tile: pa.Table, config: GraphSearchConfig) -> pa.Table:
    """Summarize a tile's verified links, skipping pairs that share a clique or a lower-numbered cluster."""
    vectors = _to_unit_vectors(tile)
    sides = tile["side"].to_numpy()
    is_candidate = np.zeros((len(tile), len(tile)), bool)
    for side in np.unique(sides):
        nodes = np.flatnonzero(sides == side)
        queries = np.flatnonzero(should_compare(sides, side))
        graph = _merge_shard_graphs(tile.take(nodes))
        for query, node in graph.range_search(
            vectors[queries], config.reach, config.beam, are_own_nodes=side == 0
        ):
            is_candidate[queries[query], nodes[node]] = True
    left, right = np.nonzero(np.triu(is_candidate | is_candidate.T, 1))
    cells = list_array_to_matrix(tile["cells"]).T
    cliques = tile["clique"].to_numpy()
    should_verify = cliques[left] != cliques[right]
    for left_cells in cells[:, left]:
        should_verify &= (left_cells >= tile["cell"][0].as_py()) | (
            left_cells != cells[:, right]
        ).all(axis=0)
    left = left[should_verify]
    right = right[should_verify]
    is_link = pair_similarities(vectors, left, vectors, right) >= config.min_cosine
    return pa.Table.from_batches([summarize_links(tile, left[is_link], right[is_link])])


def _make_synthetic_neighbors(
    points_df: DataFrame, config: GraphSearchConfig
) -> DataFrame:
    """Copy sampled points under new item IDs, rotating each in a random direction to just within the threshold."""
    cosine = config.min_cosine + _FLOAT64_TOLERANCE
    if cosine >= 1:
        return points_df.limit(0)

    def rotate_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in (
            grouped for batch in batches for grouped in _iter_groups(batch)
        ):
            vectors, seeds = _to_unit_vectors(group), group["id"].to_numpy().view(
                np.uint64
            )
            noise = np.array(
                [
                    np.random.default_rng(seed).normal(size=vectors.shape[1])
                    for seed in seeds
                ]
            )
            noise -= (noise * vectors).sum(axis=1, keepdims=True) * vectors
            rotated = cosine * vectors + math.sqrt(
                1 - cosine**2
            ) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
            yield group.drop_columns("vector").append_column(
                "vector", matrix_to_list_array(rotated)
            )

    # Sample independently of the cluster training set, whose vectors are biased away from cluster boundaries.
    sample_df = hash_sample(
        points_df.filter(F.size("vector") > 1), config.audit_vectors, "vector", "id"
    )
    rekeyed_df = sample_df.withColumns(
        {"item": F.col("item") + _DECOY_ITEMS, "id": F.xxhash64("id")}
    )
    return materialize(
        rekeyed_df.mapInArrow(rotate_vectors, points_df.schema), "decoys"
    )


def _count_exact_neighbors(
    points_df: DataFrame, probes: pa.Table, min_cosine: float
) -> dict[int, int]:
    """Count each probe's linked rows by brute force, excluding its exact duplicates. Omit probes with no links."""
    probes_by_group = {
        group_id: (group["item"].to_numpy(), _to_unit_vectors(group))
        for group_id, group in _iter_groups(probes)
    }
    broadcast_probes = points_df.sparkSession.sparkContext.broadcast(probes_by_group)

    def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 2048)
            for batch in batches
            for start in range(0, len(batch), 2048)
        )
        for group_id, group in (
            grouped for chunk in chunks for grouped in _iter_groups(chunk)
        ):
            if group_id in broadcast_probes.value:
                items, vectors = broadcast_probes.value[group_id]
                is_link = (vectors @ _to_unit_vectors(group).T >= min_cosine) & (
                    items[:, None] != group["item"].to_numpy()
                )
                link_counts = is_link @ group["copies"].to_numpy()
                yield pa.record_batch(
                    {"item": items, "linked_rows": link_counts}
                ).filter(link_counts > 0)

    counts_df = points_df.mapInArrow(count_links, "item bigint, linked_rows bigint")
    return dict(counts_df.groupBy("item").sum("linked_rows").collect())


def _mean_recall(links: DataFrame, exact_counts: dict[int, int]) -> float:
    """Return recall macro-averaged over probes, so that large duplicate groups cannot mask missed pairs."""
    probe_links_df = links.filter(f"item IN ({', '.join(map(str, exact_counts))})")
    found_counts = dict(probe_links_df.groupBy("item").sum("linked_rows").collect())
    return math.fsum(
        found_counts.get(item, 0) / count for item, count in exact_counts.items()
    ) / len(exact_counts)
