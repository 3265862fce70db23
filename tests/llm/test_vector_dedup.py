"""Tests for near-duplicate embedding detection against a brute-force baseline."""

import math

import numpy as np
import pytest

from tests.llm.support import (
    compute_expected_classes,
    capture_tile_members,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from weirflow.llm import queries, vector_dedup
from weirflow.llm.vector_dedup import (
    GraphSearchConfig,
    LowRecallError,
    find_near_duplicate_vectors,
)
from weirflow.llm.vector_graph import ProximityGraph

SCHEMA = "vec_id bigint, embedding array<float>, label int"


@pytest.fixture(scope="module")
def planted():
    """Return embedding rows with known duplicates, and their expected connected components.

    The rows contain random vectors, exact duplicates, and near-duplicate pairs and a cluster
    whose cosine similarities fall on both sides of the 0.98 threshold.
    """
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(1200, 64))
    noisy_vectors = np.vstack(
        [
            base_vectors[:300] + rng.normal(0, 0.19, (300, 64)),
            base_vectors[0] + rng.normal(0, 0.135, (240, 64)),
        ]
    )
    vectors = (
        np.vstack([base_vectors, noisy_vectors, base_vectors[:20]])
        .astype(np.float32)
        .astype(float)
    )
    labels = np.arange(len(vectors)) % 2
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pairs = np.argwhere(
        np.triu(unit_vectors @ unit_vectors.T >= 0.98, 1) & (labels[:, None] == labels)
    ).tolist()
    return list(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    ), compute_expected_classes(range(len(vectors)), pairs)


def test_finds_known_duplicates_without_false_positives(spark, planted, tmp_path):
    rows, expected = planted
    create_df(spark, SCHEMA, rows).write.parquet(f"{tmp_path}/embeddings.parquet")

    actual = collect_sorted_rows(queries.embedding_duplicates(spark, str(tmp_path)))

    assert actual == [(*row, row[0] == row[2], 1.0) for row in expected]


def test_low_recall_search_is_widened_until_target_recall_is_met(
    spark, planted, monkeypatch
):
    rows, expected = planted
    embeddings_df = create_df(spark, SCHEMA, rows)
    config = GraphSearchConfig(cell_vectors=50, overlap=1, shard_vectors=120)

    actual = collect_sorted_rows(find_near_duplicate_vectors(embeddings_df, config))

    recalls = [
        row[1] / expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
        if row[1] or expected_row[1]
    ]
    assert max(recalls) == 1
    assert np.mean(recalls) >= config.target_recall
    monkeypatch.setattr(vector_dedup, "_ATTEMPTS", 1)
    with pytest.raises(LowRecallError):
        find_near_duplicate_vectors(embeddings_df, config)


def test_low_recall_search_is_widened_when_no_sampled_vector_has_a_duplicate(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(1000, 64))
    vectors = (
        np.vstack([base_vectors, base_vectors[:40] + rng.normal(0, 0.16, (40, 64))])
        .astype(np.float32)
        .astype(float)
    )
    embeddings_df = create_df(
        spark,
        SCHEMA,
        [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())],
    )
    config = GraphSearchConfig(cell_vectors=50, overlap=1, audit_vectors=128)
    hashed_df = embeddings_df.selectExpr(
        "xxhash64(vec_id, CAST(embedding AS array<double>))", "vec_id"
    )
    sampled_ids = [
        vec_id for _, vec_id in sorted(hashed_df.collect())[: 2 * config.audit_vectors]
    ]
    excluded_ids = [vec_id for vec_id in sampled_ids if vec_id % 1000 < 40]
    vec_ids = np.setdiff1d(range(len(vectors)), excluded_ids)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pairs = vec_ids[
        np.argwhere(np.triu(unit_vectors[vec_ids] @ unit_vectors[vec_ids].T >= 0.98, 1))
    ].tolist()

    result_df = find_near_duplicate_vectors(
        embeddings_df.filter(~embeddings_df.vec_id.isin(excluded_ids)), config
    )

    assert sum(row.n_links for row in result_df.collect()) // 2 == len(pairs) > 0
    assert collect_sorted_rows(
        result_df.select("vec_id", "n_links", "component_id")
    ) == compute_expected_classes(vec_ids.tolist(), pairs)
    assert result_df.first().audited_recall >= config.target_recall


def test_recall_is_null_when_it_cannot_be_measured(spark):
    result_df = find_near_duplicate_vectors(
        create_df(spark, SCHEMA, [(1, None, 1), (2, [1.0], 1)])
    )

    assert collect_sorted_rows(result_df.select("vec_id", "audited_recall")) == [
        (1, None),
        (2, None),
    ]
    assert dict(result_df.dtypes)["audited_recall"] == "double"


def test_dense_cluster_skips_internal_search_and_keeps_links_to_outliers(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    centroid = rng.normal(size=64)
    cluster = centroid + rng.normal(0, 0.03, (600, 64))
    outliers = centroid + rng.normal(0, 0.17, (20, 64))
    vectors = (
        np.vstack([outliers, cluster, cluster[:5], rng.normal(size=(20, 64))])
        .astype(np.float32)
        .astype(float)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pairs = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.98, 1)).tolist()
    embeddings_df = create_df(
        spark,
        SCHEMA,
        [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())],
    )
    tiles = capture_tile_members(vector_dedup, monkeypatch)

    result_df = find_near_duplicate_vectors(
        embeddings_df, GraphSearchConfig(cell_vectors=1000, shard_vectors=50)
    )

    assert collect_sorted_rows(
        result_df.select("vec_id", "n_links", "component_id")
    ) == compute_expected_classes(range(len(vectors)), pairs)
    assert tiles[0].filter("id BETWEEN 20 AND 619").count() == len(cluster)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    isolated_rows = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1.0, 0.0], label) for label in (None, None, 2)
    ]
    isolated_rows.append(([1.0, 0.0, 0.0], 1))
    linked_rows = [(50, [1.0, 0.0], 1), (50, [1.0, 0.0], 1), (51, [3e38, 1e37], 1)]
    embeddings_df = create_df(
        spark,
        SCHEMA,
        [
            (None, [1.0, 0.0], 1),
            *((vec_id, *row) for vec_id, row in enumerate(isolated_rows)),
            *linked_rows,
        ],
    )

    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(embeddings_df, "id", "vector", "kept")
    ).drop("audited_recall")

    expected_unlinked = [
        (vec_id, 0, vec_id, True) for vec_id in (None, *range(len(isolated_rows)))
    ]
    assert collect_sorted_rows(result_df) == [
        *expected_unlinked,
        (50, 2, 50, True),
        (50, 2, 50, True),
        (51, 2, 50, False),
    ]
    assert find_near_duplicate_vectors(embeddings_df.limit(0)).isEmpty()


def test_pruning_keeps_one_neighbour_in_each_direction():
    angles = np.array([0, 0.1, 0.2, 0.3, -0.5])
    graph = ProximityGraph(
        np.column_stack([np.cos(angles), np.sin(angles)]), np.full((5, 3), 5)
    )

    assert graph.robust_prune(
        np.array([0]), np.array([[3, 2, 1, 1, 0, 4, 5]]), alpha=1.2
    ).tolist() == [[1, 4, 5]]
