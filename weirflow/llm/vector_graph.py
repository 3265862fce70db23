"""A flat proximity graph over the unit vectors of one shard, based on Vamana (Subramanya et al., 2019).

Searches are batched, so each hop takes only a few vectorized operations. Adjacency lists are stored as a matrix of
node indices, padded with a sentinel index equal to the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from weirflow.llm.batches import lengths_to_offsets, slices, concat_ranges

_NUM_MEDOIDS = 4
_QUERY_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 1 << 13
_HOP_BATCH_SIZE = 1 << 20


def pair_similarities(
    vectors: np.ndarray, left: np.ndarray, other_vectors: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the row-wise dot products of ``vectors[left]`` and ``other_vectors[right]``."""
    products = np.empty(len(left), vectors.dtype)
    for start in range(0, len(left), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        products[batch] = np.einsum(
            "pd,pd->p",
            vectors.take(left[batch], axis=0),
            other_vectors.take(right[batch], axis=0),
        )
    return products


class ProximityGraph:
    """A graph index for approximate nearest neighbor search over unit vectors."""

    def __init__(self, vectors: np.ndarray, adjacency: np.ndarray) -> None:
        self.size = len(vectors)
        self.adjacency = adjacency
        self._vectors = np.vstack([vectors, np.zeros(vectors.shape[1])]).astype(
            np.float32
        )
        self._medoids = _medoids(self._vectors[:-1])

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam_width: int, alpha: float
    ) -> ProximityGraph:
        """Initialize a random graph, then run two passes that query each vector and prune to ``degree`` edges."""
        size, rng = len(vectors), np.random.default_rng(0)
        adjacency = np.full((size, degree), size)
        strides = rng.permutation(np.arange(1, size))[:degree]
        adjacency[:, : len(strides)] = (np.arange(size)[:, None] + strides) % size
        graph = cls(vectors, adjacency)
        for pass_alpha in (1.0, alpha):
            for nodes in np.array_split(
                rng.permutation(size), -(-size // _QUERY_BATCH_SIZE)
            ):
                candidates, _ = graph.greedy_search(
                    graph._vectors[nodes], beam_width, nodes
                )
                adjacency[nodes] = graph.robust_prune(
                    nodes, np.hstack([candidates, adjacency[nodes]]), pass_alpha
                )
                targets, sources = graph._incoming(nodes)
                adjacency[targets] = graph.robust_prune(
                    targets, np.hstack([sources, adjacency[targets]]), pass_alpha
                )
        return graph

    def robust_prune(
        self, nodes: np.ndarray, candidates: np.ndarray, alpha: float
    ) -> np.ndarray:
        """Repeatedly select the nearest candidate and prune those ``alpha`` times closer to it than to the node."""
        vectors = self._vectors.take(candidates, axis=0)
        rows = np.arange(len(nodes))

        def squared_distances(origins: np.ndarray) -> np.ndarray:
            return 2 - 2 * (vectors @ self._vectors[origins][:, :, None])[:, :, 0]

        distances = squared_distances(nodes)
        distances[(candidates == self.size) | (candidates == nodes[:, None])] = np.inf
        neighbors = np.full((len(nodes), self.adjacency.shape[1]), self.size)
        for slot in range(neighbors.shape[1]):
            nearest = distances.argmin(axis=1)
            neighbors[:, slot] = np.where(
                np.isfinite(distances[rows, nearest]),
                candidates[rows, nearest],
                self.size,
            )
            is_occluded = alpha**2 * squared_distances(neighbors[:, slot]) < distances
            distances[is_occluded | (candidates == neighbors[:, slot, None])] = np.inf
        return neighbors

    def greedy_search(
        self,
        queries: np.ndarray,
        beam_width: int,
        query_nodes: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run best-first search from the medoids and return the top ``beam_width`` nodes and their similarities.

        If the queries are nodes of the graph, their indices in ``query_nodes`` serve as additional entry points.
        """
        num_queries = len(queries)
        visited = np.zeros((num_queries, self.size + 1), bool)
        visited[:, self.size] = True
        expanded = visited.copy()
        nodes = np.full((num_queries, beam_width), self.size)
        similarities = np.full((num_queries, beam_width), -np.inf, np.float32)

        def visit(rows: np.ndarray, candidates: np.ndarray) -> None:
            scores = (
                self._vectors.take(candidates, axis=0) @ queries[rows][:, :, None]
            )[:, :, 0]
            scores[visited[rows[:, None], candidates]] = -np.inf
            visited[rows[:, None], candidates] = True
            scores = np.hstack([similarities[rows], scores])
            candidates = np.hstack([nodes[rows], candidates])
            top_indices = (
                np.argsort(-scores, axis=1)[:, :beam_width]
                + np.arange(len(rows))[:, None] * scores.shape[1]
            )
            nodes[rows], similarities[rows] = candidates.take(top_indices), scores.take(
                top_indices
            )

        active = np.arange(num_queries)
        entry_points = np.union1d(self._medoids, self.adjacency[self._medoids])
        visit(active, np.tile(entry_points, (num_queries, 1)))
        if query_nodes is not None:
            visit(active, query_nodes[:, None])
        while True:
            is_unexpanded = ~expanded[active[:, None], nodes[active]]
            has_unexpanded = is_unexpanded.any(axis=1)
            active = active[has_unexpanded]
            if not len(active):
                return nodes, similarities
            next_nodes = nodes[active, is_unexpanded[has_unexpanded].argmax(axis=1)]
            expanded[active, next_nodes] = True
            visit(active, self.adjacency[next_nodes])

    def range_search(
        self,
        queries: np.ndarray,
        min_similarity: float,
        beam_width: int,
        are_own_nodes: bool,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, node indices) for pairs that meet ``min_similarity``.

        Greedy search finds the initial matches. Breadth-first search then follows edges in both directions until
        it finds no new nodes within range, so the number of results is unbounded.
        """
        sources, slots = np.nonzero(self.adjacency < self.size)
        targets = self.adjacency[sources, slots]
        edge_src, edge_dst = np.divmod(
            np.union1d(sources * self.size + targets, targets * self.size + sources),
            self.size,
        )
        degrees = np.bincount(edge_src, minlength=self.size)
        edge_offsets = lengths_to_offsets(degrees)
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[offset : offset + _QUERY_BATCH_SIZE].astype(np.float32)
            query_nodes = offset + np.arange(len(batch)) if are_own_nodes else None
            nodes, similarities = self.greedy_search(batch, beam_width, query_nodes)
            rows, cols = np.nonzero(similarities >= min_similarity)
            frontier = nodes[rows, cols]
            visited = np.zeros((len(batch), self.size), bool)
            visited[rows, frontier] = True
            while len(rows):
                yield offset + rows, frontier
                previously_visited = visited.copy()
                for start, stop in slices(degrees[frontier], _HOP_BATCH_SIZE):
                    fan_out = degrees[frontier[start:stop]]
                    neighbors = edge_dst[
                        concat_ranges(edge_offsets[frontier[start:stop]], fan_out)
                    ]
                    visited.put(
                        np.repeat(rows[start:stop] * self.size, fan_out) + neighbors,
                        True,
                    )
                rows, frontier = np.nonzero(visited & ~previously_visited)
                in_range = (
                    pair_similarities(batch, rows, self._vectors, frontier)
                    >= min_similarity
                )
                rows = rows[in_range]
                frontier = frontier[in_range]

    def _incoming(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the targets of edges from ``nodes`` and each target's nearest sources, as reverse edge candidates."""
        degree = self.adjacency.shape[1]
        rows, slots = np.nonzero(self.adjacency[nodes] < self.size)
        sources = nodes[rows]
        targets = self.adjacency[nodes[rows], slots]
        order = np.lexsort(
            (
                -pair_similarities(self._vectors, sources, self._vectors, targets),
                targets,
            )
        )
        sources, targets = sources[order], targets[order]
        ranks = np.arange(len(targets)) - np.searchsorted(targets, targets)
        reverse_adjacency = np.full((self.size, degree), self.size)
        reverse_adjacency[targets[ranks < degree], ranks[ranks < degree]] = sources[
            ranks < degree
        ]
        return targets[ranks == 0], reverse_adjacency[targets[ranks == 0]]


def _medoids(vectors: np.ndarray) -> np.ndarray:
    """Return medoid indices for a few well-separated regions, so searches don't all get stuck in one dense cluster."""
    similarities = [vectors @ vectors[0]]
    for _ in range(_NUM_MEDOIDS - 1):
        similarities.append(vectors @ vectors[np.max(similarities, axis=0).argmin()])
    region_ids = np.argmax(similarities, axis=0)
    regions = (
        np.flatnonzero(region_ids == region_id) for region_id in np.unique(region_ids)
    )
    return np.array(
        [
            members[(vectors[members] @ vectors[members].sum(axis=0)).argmax()]
            for members in regions
        ]
    )
