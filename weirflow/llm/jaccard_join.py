"""Jaccard similarity self-join on word shingles, using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Each run buckets the shingle sets by a MinHash token, so two sets collide with probability equal to their Jaccard
similarity. Large buckets are split again by the next token, and small ones are compared by brute force: first by
sketch, then exactly. Runs are repeated until a pair at the threshold is found with the target probability. A pair
is evaluated only in the first run where it shares a leaf bucket, so it is counted once and pairs are never
shuffled. A large group of near-duplicates is handled as a clique, without pairwise comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.llm.batches import (
    lengths_to_offsets,
    build_list_array,
    list_array_to_matrix,
    map_whole_groups,
    materialize_in_small_batches,
    matrix_to_list_array,
    find_run_offsets,
    slices,
    concat_ranges,
    iter_text_chunks,
)
from weirflow.llm.cliques import summarize_clique_links, find_cliques
from weirflow.llm.components import (
    LINK_SUMMARY_SCHEMA,
    deduplicate_by_fingerprint,
    assign_duplicate_classes,
    summarize_links,
)
from weirflow.llm.tiles import should_compare, into_tiles, with_block
from weirflow.llm.words import TokenizedTexts, mix64
from weirflow.operators.lookup import broadcast_if_small, lookup
from weirflow.workspace import materialize

_TILE_KEYS = ("bucket", "tile")
_SKETCH_DEVIATIONS = 4.5
_ROUNDING_TOLERANCE = 1e-9
_SAMPLING_STEP = 1024
_MATRIX_CELLS = 1 << 22
_PAIR_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold and search parameters for the Chosen Path join.

    Buckets of up to ``small_bucket`` sets are not split further. A bucket that is still larger at ``max_depth`` is
    compared exhaustively, in blocks of about ``block_sets`` sets and ``block_shingles`` shingles. Buckets
    of more than ``block_sets`` sets are searched for cliques first.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.999
    max_depth: int = 6
    small_bucket: int = 32
    block_sets: int = 512
    block_shingles: int = 1 << 19

    @property
    def runs(self) -> int:
        """Number of runs needed for the target recall, assuming a pair at the threshold always split to full depth."""
        miss_probability = 1 - self.threshold**self.max_depth
        return (
            math.ceil(math.log(1 - self.target_recall, miss_probability))
            if miss_probability
            else 1
        )

    @property
    def max_sketch_distance(self) -> float:
        """Hamming distance between sketches that a pair at the threshold is extremely unlikely to exceed."""
        n_bits = self.runs * self.max_depth
        mismatch_rate = (1 - self.threshold) / 2
        return n_bits * mismatch_rate + _SKETCH_DEVIATIONS * math.sqrt(
            n_bits * mismatch_rate * (1 - mismatch_rate)
        )


def assign_similarity_classes(
    docs: DataFrame, paths: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_links``, ``class_id`` and ``kept`` for every row.

    Two rows are linked if the Jaccard similarity of their shingles reaches the threshold. ``class_id`` is the
    smallest id in the connected component, and ``kept`` flags the rows with that id. A text shorter than a shingle
    is treated as one shingle, so it only matches its own duplicates. Rows with no words or a null id have no links
    and are kept. Repeated rows count as duplicates of each other. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("id"),
        F.xxhash64("text").alias("text_hash"),
        "text",
    )
    signatures = texts.mapInArrow(
        partial(_compute_signatures, paths),
        "id bigint, text_hash bigint, fingerprint binary, size bigint, tokens array<array<int>>, sketch array<bigint>",
    )
    signatures = materialize_in_small_batches(signatures, "signatures")
    distinct_sets = deduplicate_by_fingerprint(
        signatures, "text_hash", "size", "tokens", "sketch"
    )

    leaf_buckets = _find_leaf_buckets(distinct_sets, paths)
    cliques = _find_jaccard_cliques(texts, distinct_sets, leaf_buckets, paths)
    members = _build_tile_members(distinct_sets, leaf_buckets, cliques, paths)
    candidates = map_whole_groups(
        members,
        _TILE_KEYS,
        partial(_filter_candidate_members, paths),
        members.schema.toDDL(),
    )
    candidates = materialize(candidates, "candidates")
    candidate_keys = broadcast_if_small(candidates.select("id", "text_hash"))
    candidate_texts = texts.join(
        candidate_keys, ["id", "text_hash"], "left_semi"
    ).distinct()
    candidates_with_text = candidates.join(candidate_texts, ["id", "text_hash"])
    links = map_whole_groups(
        candidates_with_text,
        _TILE_KEYS,
        partial(_verify_candidate_pairs, paths),
        LINK_SUMMARY_SCHEMA,
    )
    links = materialize_in_small_batches(
        links.unionByName(summarize_clique_links(cliques)), "links"
    )

    classes = assign_duplicate_classes(signatures, distinct_sets, links)
    return classes.withColumn(
        "kept", F.col("id").eqNullSafe(F.col("class_id"))
    ).withColumnRenamed("id", "doc_id")


def drop_near_duplicates(
    docs: DataFrame, paths: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return the rows with the smallest id in their class, with all columns. Repeated rows are deduplicated."""
    classes = assign_similarity_classes(docs, paths)
    doc_status = classes.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n")
    )
    duplicates = materialize(doc_status.filter("NOT kept OR n > 1"), "duplicates")
    unique_docs = docs.join(broadcast_if_small(duplicates), "doc_id", "left_anti")
    repeated_docs = docs.join(
        broadcast_if_small(duplicates.filter("kept")), "doc_id", "left_semi"
    )
    return unique_docs.unionByName(repeated_docs.dropDuplicates(["doc_id", "text"])).to(
        docs.schema.toNullable()
    )


def _find_leaf_buckets(distinct_sets: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    """Find each set's leaf bucket per run: its first small bucket, or else its deepest. Singletons are dropped.

    Only large buckets are split again, so no level has more than one row per set and run. Texts that merely
    share a common passage are separated after a split or two and incur no further cost.
    """
    active_paths = distinct_sets.select(
        "item", "size", F.posexplode("tokens").alias("run", "tokens")
    )
    n_blocks = F.greatest(
        F.col("members") / paths.block_sets, F.col("shingles") / paths.block_shingles
    )
    leaf_buckets = []
    for depth in range(1, paths.max_depth + 1):
        is_leaf = (F.col("members") <= paths.small_bucket) | F.lit(
            depth == paths.max_depth
        )
        bucketed = active_paths.withColumn(
            "bucket", F.xxhash64("run", F.slice("tokens", 1, depth))
        )
        bucket_sizes = bucketed.groupBy("bucket").agg(
            F.count("*").alias("members"), F.sum("size").alias("shingles")
        )
        bucket_sizes = materialize(bucket_sizes.filter("members > 1"), "buckets")
        bucket_members = materialize(
            lookup(bucketed, bucket_sizes, ["bucket"]).filter("members IS NOT NULL"),
            "paths",
        )
        leaf_buckets.append(
            bucket_members.filter(is_leaf).withColumn(
                "blocks", F.least(F.ceil(n_blocks), "members")
            )
        )
        if bucket_sizes.filter(~is_leaf).isEmpty():
            break
        active_paths = bucket_members.filter(~is_leaf).select(active_paths.columns)
    return reduce(DataFrame.unionByName, leaf_buckets)


def _find_jaccard_cliques(
    texts: DataFrame,
    distinct_sets: DataFrame,
    leaf_buckets: DataFrame,
    paths: ChosenPathConfig,
) -> DataFrame:
    def with_text(items: DataFrame) -> DataFrame:
        item_keys = materialize(
            items.join(
                distinct_sets.select("item", "id", "text_hash", "copies"), "item"
            ),
            "wanted",
        )
        return texts.join(broadcast_if_small(item_keys), ["id", "text_hash"])

    large_buckets = leaf_buckets.filter(F.col("members") > paths.block_sets)
    return find_cliques(
        large_buckets,
        ["bucket"],
        with_text,
        partial(_compute_majority_shingles, paths),
        partial(_is_near_centre, paths),
    )


def _compute_majority_shingles(paths: ChosenPathConfig, sample: pa.Table) -> bytes:
    """Return the shingles that occur in more than half of the texts in ``sample``."""
    shingles, doc_freqs = np.unique(
        np.concatenate(list(_iter_shingle_sets(paths, sample.to_batches()))),
        return_counts=True,
    )
    return shingles[2 * doc_freqs > len(sample)].tobytes()


def _is_near_centre(paths: ChosenPathConfig, rows: pa.RecordBatch) -> np.ndarray:
    """Check whether each set overlaps its centre C enough to be similar to every other set that passes this check.

    Sets A and B share at least |A & C| + |B & C| - |C| shingles, and need t / (1 + t) * (|A| + |B|) to reach the
    threshold t. Splitting both sums between the two sets, A passes if |A & C| - |C| / 2 > t / (1 + t) * |A|.
    """
    min_overlap_ratio = paths.threshold / (1 + paths.threshold) + _ROUNDING_TOLERANCE
    is_near = []
    for shingles, serialized_centre in zip(
        _iter_shingle_sets(paths, [rows]), rows["centre"]
    ):
        centre = np.frombuffer(serialized_centre.as_py(), np.uint64)
        overlap = len(np.intersect1d(shingles, centre, assume_unique=True))
        is_near.append(overlap - len(centre) / 2 > min_overlap_ratio * len(shingles))
    return np.array(is_near, bool)


def _build_tile_members(
    distinct_sets: DataFrame,
    leaf_buckets: DataFrame,
    cliques: DataFrame,
    paths: ChosenPathConfig,
) -> DataFrame:
    """Assign each set to the tiles of its leaf bucket in every run, along with its buckets from ``earlier`` runs.

    A bucket that fits in one block is a single tile. Only multi-block buckets are joined with the cliques: every
    clique member is in at least one of those, and its negative clique id is propagated to its other buckets.
    """
    block_load = F.least(
        F.greatest(F.lit(1 / paths.block_sets), F.col("size") / paths.block_shingles),
        F.lit(1.0),
    )
    single_tile_columns = {
        "block": F.lit(0),
        "partners": F.lit(1),
        "clique": F.col("item"),
    }
    assignments = (
        with_block(
            leaf_buckets.filter("blocks > 1"), ["bucket"], cliques, "item", block_load
        )
        .unionByName(
            leaf_buckets.filter("blocks = 1")
            .drop("blocks")
            .withColumns(single_tile_columns)
        )
        .groupBy("item")
        .agg(
            F.min("clique").alias("clique"),
            F.collect_list(F.struct("run", "bucket", "block", "partners")).alias(
                "ends"
            ),
        )
        .join(
            distinct_sets.select("item", "id", "text_hash", "copies", "sketch"), "item"
        )
        .withColumn("bucket_of_run", F.map_from_arrays("ends.run", "ends.bucket"))
        .select("*", F.inline("ends"))
    )
    # Fill missing entries with the item id, which is unique and so never matches another set.
    earlier_buckets = F.transform(
        F.sequence(F.lit(0), F.lit(paths.runs - 1)),
        lambda run: F.coalesce(
            F.when(run < F.col("run"), F.try_element_at("bucket_of_run", run)), "item"
        ),
    )
    return into_tiles(
        assignments.withColumn("earlier", earlier_buckets).drop(
            "ends", "bucket_of_run", "run"
        )
    )


def _iter_shingle_sets(
    paths: ChosenPathConfig, rows: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for chunk in iter_text_chunks(rows):
        yield from _build_shingle_sets(chunk["text"], paths.shingle_words)


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    hashes, counts = TokenizedTexts.of(texts).windows(shingle_words, pad_short=True)
    sorted_shingles = (
        np.sort(hashes[start:stop])
        for start, stop in pairwise(lengths_to_offsets(counts).tolist())
    )
    return [
        np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        for shingles in sorted_shingles
    ]


def _compute_minhash_tokens(
    shingles: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return the shingle with the smallest hash under each multiplicative hash function."""
    tokens = shingles.astype(np.uint32) if len(shingles) else np.zeros(1, np.uint32)
    chunks = (
        tokens[start : start + _SAMPLING_STEP]
        for start in range(0, len(tokens), _SAMPLING_STEP)
    )
    min_tokens = np.column_stack(
        [chunk[(multipliers * chunk).argmin(axis=1)] for chunk in chunks]
    )
    return min_tokens[
        np.arange(len(min_tokens)), (multipliers * min_tokens).argmin(axis=1)
    ]


def _compute_signatures(
    paths: ChosenPathConfig, rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each text's shingle set fingerprint, MinHash token per run and depth, and 1-bit MinHash sketch."""
    n_hashes = paths.runs * paths.max_depth
    multipliers = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )[:, None]
    for chunk in iter_text_chunks(rows):
        shingle_sets = _build_shingle_sets(chunk["text"], paths.shingle_words)
        tokens = np.array(
            [
                _compute_minhash_tokens(shingles, multipliers)
                for shingles in shingle_sets
            ]
        ).view(np.int32)
        sketches = np.packbits(
            np.pad(tokens < 0, ((0, 0), (0, -n_hashes % 64))), axis=1
        ).view(np.int64)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) and has_id else None
            for shingles, has_id in zip(
                shingle_sets, chunk["id"].is_valid().to_pylist()
            )
        ]
        tokens_by_run = matrix_to_list_array(tokens.reshape(-1, paths.max_depth))
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "text_hash": chunk["text_hash"],
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "size": pa.array(map(len, shingle_sets), pa.int64()),
                "tokens": build_list_array(
                    tokens_by_run, np.arange(len(shingle_sets) + 1) * paths.runs
                ),
                "sketch": matrix_to_list_array(sketches),
            }
        )


def _find_candidate_pairs(
    paths: ChosenPathConfig, members: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs within each tile that have similar sketches, sorted by left index.

    Pairs that are in the same clique or shared a bucket in an earlier run are excluded.
    """
    tile_offsets = find_run_offsets(*(members[key].to_numpy() for key in _TILE_KEYS))
    row_indices = np.arange(len(members))
    pair_counts = np.repeat(tile_offsets[1:], np.diff(tile_offsets)) - row_indices - 1
    sides = members["side"].to_numpy()
    sketches = list_array_to_matrix(members["sketch"]).T.copy()
    exclusion_keys = [
        members["clique"].to_numpy(),
        *list_array_to_matrix(members["earlier"]).T.copy(),
    ]
    pair_batches = []
    for start, stop in slices(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(row_indices[start:stop], pair_counts[start:stop])
        right = concat_ranges(row_indices[start:stop] + 1, pair_counts[start:stop])
        distance = sum(
            np.bitwise_count(word[left] ^ word[right]).astype(np.int16)
            for word in sketches.view(np.uint64)
        )
        is_candidate = (distance <= paths.max_sketch_distance) & should_compare(
            sides[left], sides[right]
        )
        left, right = left[is_candidate], right[is_candidate]
        for group_ids in exclusion_keys:
            is_candidate = group_ids[left] != group_ids[right]
            left, right = left[is_candidate], right[is_candidate]
        pair_batches.append(np.array([left, right], np.int32))
    left, right = np.concatenate(pair_batches, axis=1)
    return left, right


def _filter_candidate_members(
    paths: ChosenPathConfig, members: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    is_candidate = np.zeros(len(members), bool)
    for row_indices in _find_candidate_pairs(paths, members):
        is_candidate[row_indices] = True
    yield members.filter(is_candidate)


def _verify_candidate_pairs(
    paths: ChosenPathConfig, members: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    left, right = _find_candidate_pairs(paths, members)
    shingle_sets = _iter_shingle_sets(paths, [members])
    tile_offsets = find_run_offsets(*(members[key].to_numpy() for key in _TILE_KEYS))
    is_link = np.zeros(len(left), bool)
    for (start, stop), pair_range in zip(
        pairwise(tile_offsets), pairwise(np.searchsorted(left, tile_offsets))
    ):
        tile_sets = [next(shingle_sets) for _ in range(start, stop)]
        sizes = np.array([len(shingles) for shingles in tile_sets])
        tile_left = left[slice(*pair_range)] - start
        tile_right = right[slice(*pair_range)] - start
        overlaps = _compute_intersection_sizes(tile_sets)[tile_left, tile_right]
        is_link[slice(*pair_range)] = (
            overlaps / (sizes[tile_left] + sizes[tile_right] - overlaps)
            >= paths.threshold
        )
    yield summarize_links(members, left[is_link], right[is_link])


def _compute_intersection_sizes(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as an incidence matrix product. Only off-diagonal entries are valid."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(find_run_offsets(shingles[order]))
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(s) for s in shingle_sets]
    )[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = lengths_to_offsets(doc_freqs)
    overlaps = np.zeros((len(shingle_sets), len(shingle_sets)))
    chunk_size = _MATRIX_CELLS // len(shingle_sets)
    for start in range(0, len(doc_freqs), chunk_size):
        counts = doc_freqs[start : start + chunk_size]
        incidence = np.zeros((len(counts), len(shingle_sets)), np.float32)
        incidence[
            np.repeat(np.arange(len(counts)), counts),
            set_indices[offsets[start] : offsets[start + len(counts)]],
        ] = 1
        overlaps += incidence.T @ incidence
    return overlaps
