"""Assign any number of vectors to overlapping clusters using a fixed-size residual quantization model.

A cluster centre is the sum of one centroid per level, and each level is fitted to the residuals of the previous
levels. A small dataset uses only a few first-level centroids, while a billion vectors use all levels.
"""

from __future__ import annotations

import numpy as np

_LEVELS = 5
_CENTROIDS = 64
_ITERATIONS = 8
_THINNING_STEP = 512


def train_codebooks(sample: np.ndarray, dedup_threshold: float) -> np.ndarray:
    """Train one k-means codebook per level from a non-empty sample of unit vectors.

    Vectors whose cosine similarity to an earlier one is at least ``dedup_threshold`` are dropped. Otherwise a group
    of near-duplicates would attract several centroids and be split across cluster boundaries.
    """
    is_distinct = np.ones(len(sample), bool)
    for start in range(0, len(sample), _THINNING_STEP):
        is_similar = (
            sample[start : start + _THINNING_STEP] @ sample[: start + _THINNING_STEP].T
            >= dedup_threshold
        )
        is_distinct[start : start + _THINNING_STEP] = ~np.tril(
            is_similar, start - 1
        ).any(axis=1)
    residuals = sample[is_distinct].astype(np.float32)
    rng = np.random.default_rng(0)
    codebooks = []
    for _ in range(_LEVELS):
        assignments = rng.integers(_CENTROIDS, size=len(residuals))
        for _ in range(_ITERATIONS):
            membership = (assignments == np.arange(_CENTROIDS)[:, None]).astype(
                np.float32
            )
            centroids = (
                membership
                @ residuals
                / np.maximum(membership.sum(axis=1, keepdims=True), 1)
            )
            assignments = (
                (centroids**2).sum(axis=1) - 2 * residuals @ centroids.T
            ).argmin(axis=1)
        codebooks.append(centroids)
        residuals = residuals - centroids[assignments]
    return np.array(codebooks)


def find_nearest_cells(
    vectors: np.ndarray, codebooks: np.ndarray, num_cells: int, top_k: int
) -> np.ndarray:
    """Return the ids of each vector's ``top_k`` nearest clusters out of about ``num_cells``, using beam search."""
    residuals = resize_vectors(vectors, codebooks.shape[2])[:, None, :]
    cell_ids = np.zeros((len(vectors), 1), np.int64)
    row_indices = np.arange(len(vectors))[:, None]
    for codebook in codebooks:
        if num_cells <= 1:
            break
        centroids = codebook[:num_cells]
        num_cells = -(-num_cells // len(codebook))
        squared_distances = (
            (residuals**2).sum(axis=2, keepdims=True)
            - 2 * residuals @ centroids.T
            + (centroids**2).sum(axis=1)
        )
        top_indices = np.argsort(
            squared_distances.reshape(len(vectors), -1), axis=1, kind="stable"
        )[:, :top_k]
        beam_indices, centroid_indices = np.divmod(top_indices, len(centroids))
        cell_ids = (
            cell_ids[row_indices, beam_indices] * len(centroids) + centroid_indices
        )
        residuals = residuals[row_indices, beam_indices] - centroids[centroid_indices]
    return cell_ids


def resize_vectors(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``dimensions`` so that one model can cluster vectors of any length."""
    return np.pad(
        vectors[:, :dimensions], ((0, 0), (0, max(0, dimensions - vectors.shape[1])))
    )
