"""Find word windows that documents share with earlier documents, and their approximate positions.

Every window is fingerprinted. Fingerprints are serialized into blocks, at about ten bytes per fingerprint, and each
shuffle radix-partitions them by eight more bits until equal fingerprints are in one group of bounded size. Each stage
keeps only the earliest document per fingerprint, so even a passage shared by a third of the corpus adds little skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from weirflow.llm.batches import find_run_offsets, concat_ranges, iter_text_chunks
from weirflow.llm.words import TokenizedTexts
from weirflow.session import get_parallelism

_FAN_OUT = 256
_SHUFFLE_BLOCK_SCHEMA = (
    "bucket bigint, lane bigint, fingerprints binary, places binary, links binary"
)
_LINK_COLUMNS = ("doc_id", "source_id", "first", "source_first", "last", "source_last")


def find_shared_windows(
    docs: DataFrame, width: int, group_bytes: int = 8 << 20
) -> DataFrame:
    """Return candidate ranges as ``doc_id, start, stop, source_id, source_start, source_stop`` rows.

    ``doc_id`` and ``text`` must be non-null. Every ``width``-word window that also occurs in an earlier document
    lies between ``start`` and ``stop`` in one of its document's rows, and appears in that row's source range.
    Each shuffle group holds the windows of about ``group_bytes`` bytes of text.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    buckets = _FAN_OUT
    lanes = math.ceil(text_bytes / group_bytes / _FAN_OUT)
    blocks_df = docs.select("doc_id", "text").mapInArrow(
        partial(_fingerprint_windows, width, lanes), _SHUFFLE_BLOCK_SCHEMA
    )
    while lanes > 1:
        buckets = buckets * _FAN_OUT
        lanes = math.ceil(lanes / _FAN_OUT)
        blocks_df = _reshuffle_blocks(blocks_df, buckets, lanes)
    links_df = _group_blocks(blocks_df).applyInArrow(
        _extract_links, ", ".join(f"{name} bigint" for name in _LINK_COLUMNS)
    )
    return links_df.groupBy("doc_id", "source_id").agg(
        F.min("first").alias("start"),
        (F.max("last") + width).alias("stop"),
        F.min("source_first").alias("source_start"),
        (F.max("source_last") + width).alias("source_stop"),
    )


def _group_blocks(blocks_df: DataFrame) -> GroupedData:
    return blocks_df.repartition(
        get_parallelism(blocks_df.sparkSession), "bucket", "lane"
    ).groupBy("bucket", "lane")


def _reshuffle_blocks(blocks_df: DataFrame, buckets: int, lanes: int) -> DataFrame:
    def deduplicate_and_rebucket(group: pa.Table) -> pa.Table:
        return _serialize_blocks(
            *_keep_earliest(*_deserialize_blocks(group)), buckets, lanes
        )

    return _group_blocks(blocks_df).applyInArrow(
        deduplicate_and_rebucket, _SHUFFLE_BLOCK_SCHEMA
    )


def _fingerprint_windows(
    width: int, lanes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    empty_links = np.zeros((len(_LINK_COLUMNS), 0), np.int64)
    for chunk in iter_text_chunks(batches):
        fingerprints, counts = TokenizedTexts.of(chunk["text"]).windows(width)
        if len(fingerprints):
            locations = np.array(
                [
                    np.repeat(chunk["doc_id"].to_numpy(), counts),
                    concat_ranges(np.zeros_like(counts), counts),
                ]
            )
            yield from _serialize_blocks(
                *_keep_earliest(fingerprints, locations, empty_links), _FAN_OUT, lanes
            ).to_batches()


def _extract_links(group: pa.Table) -> pa.Table:
    _, _, links = _keep_earliest(*_deserialize_blocks(group))
    return pa.table(dict(zip(_LINK_COLUMNS, links)))


def _keep_earliest(
    fingerprints: np.ndarray, locations: np.ndarray, links: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep the earliest document for each fingerprint and link later documents to it.

    Each column of ``locations`` is a (document, position) pair. The earliest document's first and last positions are
    both retained, because a later stage may find that it duplicates an even earlier document.
    """
    order = np.argsort(fingerprints)
    counts = np.diff(find_run_offsets(fingerprints[order]))
    dup_indices = order[np.repeat(counts > 1, counts)]
    dup_indices = dup_indices[
        np.lexsort(
            (
                locations[1, dup_indices],
                locations[0, dup_indices],
                fingerprints[dup_indices],
            )
        )
    ]
    offsets = find_run_offsets(fingerprints[dup_indices])
    earliest_indices = np.repeat(dup_indices[offsets[:-1]], np.diff(offsets))
    (doc_ids, positions), (source_ids, source_positions) = (
        locations[:, dup_indices],
        locations[:, earliest_indices],
    )
    new_links = np.array(
        [doc_ids, source_ids, positions, source_positions, positions, source_positions]
    )[:, doc_ids != source_ids]
    keep_mask = np.ones(len(fingerprints), bool)
    is_last_in_doc = np.zeros(len(dup_indices), bool)
    is_last_in_doc[find_run_offsets(earliest_indices, doc_ids)[1:] - 1] = True
    keep_mask[dup_indices] = (dup_indices == earliest_indices) | (
        is_last_in_doc & (doc_ids == source_ids)
    )
    return (
        fingerprints[keep_mask],
        locations.compress(keep_mask, axis=1),
        _merge_links_by_pair(np.hstack([links, new_links])),
    )


def _merge_links_by_pair(links: np.ndarray) -> np.ndarray:
    links = links.take(np.lexsort(links[:2]), axis=1)
    starts = find_run_offsets(*links[:2])[:-1]
    minima = np.minimum.reduceat(links[:4], starts, axis=1)
    maxima = np.maximum.reduceat(links[4:], starts, axis=1)
    return np.vstack([minima, maxima])


def _serialize_blocks(
    fingerprints: np.ndarray,
    locations: np.ndarray,
    links: np.ndarray,
    buckets: int,
    lanes: int,
) -> pa.Table:
    """Serialize one block per value of the next eight fingerprint bits, distributing ``links`` round-robin."""
    digits = (fingerprints // (buckets // _FAN_OUT)).astype(np.uint8)
    order = np.argsort(digits, kind="stable")
    fingerprints, locations, offsets = (
        fingerprints[order],
        locations.take(order, axis=1),
        find_run_offsets(digits[order]),
    )
    first_fingerprints = fingerprints[offsets[:-1]]
    ranges = list(pairwise(offsets))
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.table(
        {
            "bucket": (first_fingerprints % buckets).astype(np.int64),
            "lane": ((first_fingerprints >> 32) % lanes).astype(np.int64),
            "fingerprints": [
                fingerprints[start:stop].tobytes() for start, stop in ranges
            ],
            "places": [
                compress(_encode_byte_planes(locations[:, start:stop]))
                for start, stop in ranges
            ],
            "links": [
                links[:, block_index :: len(ranges)].tobytes()
                for block_index in range(len(ranges))
            ],
        }
    )


def _encode_byte_planes(locations: np.ndarray) -> bytes:
    """Delta-encode locations and split them into byte planes, which are mostly zeros and compress well."""
    return np.diff(locations, prepend=0).reshape(-1, 1).view(np.uint8).T.tobytes()


def _deserialize_blocks(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    planes = (
        np.frombuffer(decompress(payload), np.uint8).reshape(8, -1)
        for payload in blocks["places"].to_pylist()
    )
    locations = [
        np.ascontiguousarray(plane.T).view(np.int64).reshape(2, -1).cumsum(axis=1)
        for plane in planes
    ]
    links = [
        np.frombuffer(payload, np.int64).reshape(len(_LINK_COLUMNS), -1)
        for payload in blocks["links"].to_pylist()
    ]
    return (
        np.frombuffer(b"".join(blocks["fingerprints"].to_pylist()), np.uint64),
        np.hstack(locations),
        np.hstack(links),
    )
