"""Remove passages that already occur in an earlier document, using suffix automata built from reference shards.

Matching every document against an automaton of every corpus shard would be quadratic. Window fingerprints first
identify the repeated passages (references) and the documents that repeat them (readers). The most repeated
references form a bounded-size shard whose automaton is broadcast, so their many readers are matched map-side.
The remaining references grow with the corpus and cannot all be broadcast, so each of their shards is co-partitioned
with its readers. The words to remove are always determined by an automaton's matching statistics.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.functions.evaluation import with_columns_evaluated_once, bind_once
from weirflow.llm.batches import materialize_in_small_batches, iter_text_chunks
from weirflow.llm.columns import restore_input_row, pack_input_row
from weirflow.llm.shared_windows import find_shared_windows
from weirflow.llm.suffix_automaton import SuffixAutomaton
from weirflow.llm.words import hash_byte_strings
from weirflow.operators.lookup import broadcast_if_small, lookup
from weirflow.session import get_parallelism
from weirflow.workspace import materialize

# Role of a word range in its shard: indexed by the automaton, to be matched against it, or already matched.
_REFERENCE, _READER, _MATCH = range(3)
_BROADCAST_SHARD = -1
_MAX_BROADCAST_REFERENCES = 2000
_SPAN_COLUMNS = ("doc_id", "text_hash", "start", "stop")
_SPANS_SCHEMA = pa.schema([(name, pa.int64()) for name in _SPAN_COLUMNS])
_RANGES_SCHEMA = pa.schema(
    [
        *_SPANS_SCHEMA,
        ("shard", pa.int64()),
        ("role", pa.int32()),
        ("words", pa.binary()),
    ]
)
_SPANS_DDL = ", ".join(f"{name} bigint" for name in _SPAN_COLUMNS)
_RANGES_DDL = f"{_SPANS_DDL}, shard bigint, role int, words binary"


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. None of them affects the result.

    The broadcast automaton holds at most ``broadcast_words`` words. Every other shard holds about ``shard_words``
    words of references and readers combined. Fingerprints are grouped per ``group_bytes`` bytes of text.
    """

    broadcast_words: int = 100_000
    shard_words: int = 100_000
    group_bytes: int = 8 << 20


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 13, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Add each row's repeated ``spans``, their word count ``n_removed``, and the remaining ``kept_text``.

    A word is removed if it is part of a sequence of ``min_words`` words that also occurs in an input document with
    a smaller ``doc_id``. Spans are maximal ranges of zero-based word positions, with ``stop`` exclusive. Remaining
    words keep their trailing whitespace, and texts without spans, including null and empty ones, are unchanged.

    Repeats within a document, or between rows with the same id, are not removed. Rows with a null id are never
    matched against other rows. Other columns pass through unless an output column has the same name.
    """
    key_columns = F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(
        "text"
    ).alias("text_hash")
    texts = docs.select(*key_columns, "text").dropna()
    spans = materialize_in_small_batches(
        _merge_spans(_matches(texts, min_words, sharding)), "spans"
    )
    joined = pack_input_row(docs, *key_columns, "text").join(
        broadcast_if_small(spans), ["doc_id", "text_hash"], "left"
    )
    joined = joined.withColumn("spans", F.coalesce("spans", F.array()))
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["stop"] - span["start"],
    )
    kept_text = F.when(
        F.size("spans") > 0, _remove_spans(F.col("text"), F.col("spans"))
    ).otherwise(F.col("text"))
    return restore_input_row(
        with_columns_evaluated_once(joined, n_removed=n_removed, kept_text=kept_text),
        "spans",
        "n_removed",
        "kept_text",
    )


def _matches(texts: DataFrame, min_words: int, sharding: ShardingConfig) -> DataFrame:
    """Return the spans matched by the automata. Spans may overlap."""
    spark = texts.sparkSession
    repeats = materialize_in_small_batches(
        find_shared_windows(texts, min_words, sharding.group_bytes), "repeats"
    )
    references = repeats.groupBy("source_id").agg(
        F.min("source_start").alias("start"),
        F.max("source_stop").alias("stop"),
        F.sum(F.col("stop") - F.col("start")).alias("demand"),
    )
    references = materialize(
        references.withColumn("size", F.col("stop") - F.col("start")), "references"
    )

    is_broadcast = F.expr(
        f"source_id IN ({_select_broadcast_references(references, sharding.broadcast_words)})"
    )
    broadcast_automaton = spark.sparkContext.broadcast(
        tuple(_build_automaton(texts, references.filter(is_broadcast)))
    )
    # Replicate a reference across several shards (salting) if it has too many readers for one.
    num_replicas = F.when(is_broadcast, 0).otherwise(
        F.ceil(F.col("demand") / F.greatest("size", F.lit(sharding.shard_words)))
    )
    references = references.withColumn("lanes", num_replicas)
    total_words = (
        references.agg(F.sum(F.col("demand") + F.col("size") * F.col("lanes"))).first()[
            0
        ]
        or 1
    )
    shards = math.ceil(total_words / sharding.shard_words)

    def match_shard(ranges: pa.Table) -> pa.Table:
        return _match_shard(ranges, min_words, 2 * sharding.shard_words)

    texts_with_requests = _with_requests(
        texts,
        materialize(_build_range_requests(repeats, references, shards), "requests"),
    )
    ranges = texts_with_requests.mapInArrow(
        partial(_process_range_requests, broadcast_automaton, min_words, shards),
        _RANGES_DDL,
    )
    return (
        ranges.repartition(get_parallelism(spark), "shard")
        .groupBy("shard")
        .applyInArrow(match_shard, _SPANS_DDL)
    )


def _select_broadcast_references(references: DataFrame, max_words: int) -> str:
    """Return an SQL list of ids for the references with the most readers per word, up to ``max_words`` in total."""
    ranked = references.orderBy(
        (F.col("demand") / F.col("size")).desc(), "source_id"
    ).select("source_id", "size")
    id_literals = ["NULL"]
    for source_id, size in ranked.take(_MAX_BROADCAST_REFERENCES):
        if size <= max_words:
            id_literals.append(f"{source_id}L")
            max_words -= size
    return ", ".join(id_literals)


def _build_automaton(texts: DataFrame, references: DataFrame) -> SuffixAutomaton:
    """Build an automaton on the driver. The references must be small enough to collect."""
    request = F.array(
        F.struct(
            F.lit(0).alias("shard"), F.lit(_REFERENCE).alias("role"), "start", "stop"
        )
    )
    requests = F.broadcast(
        references.select(F.col("source_id").alias("doc_id"), request.alias("requests"))
    )
    passages = _with_requests(texts, requests).mapInArrow(
        partial(_process_range_requests, None, 0, 1), _RANGES_DDL
    )
    sorted_passages = sorted(passages.select("doc_id", "words").distinct().collect())
    return SuffixAutomaton.of(
        (doc_id, _unpack_word_hashes(words)) for doc_id, words in sorted_passages
    )


def _build_range_requests(
    repeats: DataFrame, references: DataFrame, shards: int
) -> DataFrame:
    """Return the word ranges that each document must send to each shard."""

    def assign_shard(salt: Column) -> Column:
        hashed_shard = F.pmod(
            F.xxhash64("source_id", salt.cast("bigint")), F.lit(shards)
        )
        return (
            F.when(F.col("lanes") > 0, hashed_shard)
            .otherwise(_BROADCAST_SHARD)
            .alias("shard")
        )

    reader_ranges = lookup(
        repeats, references.select("source_id", "lanes"), ["source_id"]
    ).select(
        "doc_id",
        assign_shard(F.pmod(F.xxhash64("doc_id"), F.col("lanes"))),
        F.lit(_READER).alias("role"),
        "start",
        "stop",
    )
    reference_ranges = (
        references.filter("lanes > 0")
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
        .select(
            "source_id", assign_shard(F.col("lane")), F.lit(_REFERENCE), "start", "stop"
        )
    )
    return (
        reader_ranges.union(reference_ranges)
        .repartition("doc_id")
        .groupBy("doc_id", "shard", "role")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("shard", "role", "start", "stop")).alias("requests")
        )
    )


def _with_requests(texts: DataFrame, requests: DataFrame) -> DataFrame:
    return texts.join(broadcast_if_small(requests), "doc_id").withColumn(
        "text", F.col("text").cast("binary")
    )


def _unpack_word_hashes(packed_hashes: bytes) -> list[int]:
    return np.frombuffer(packed_hashes, np.uint64).tolist()


def _find_matching_spans(
    automaton: SuffixAutomaton, reader: dict, min_words: int
) -> Iterator[dict]:
    for start, stop in automaton.matched_spans(
        _unpack_word_hashes(reader["words"]), reader["doc_id"], min_words
    ):
        yield reader | {
            "start": reader["start"] + start,
            "stop": reader["start"] + stop,
            "role": _MATCH,
            "words": None,
        }


def _process_range_requests(
    broadcast_automaton: Broadcast | None,
    min_words: int,
    shards: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract the requested ranges as word hashes, matching those for the broadcast shard map-side."""
    for chunk in iter_text_chunks(batches):
        output_rows = []
        for doc in chunk.to_pylist():
            words = doc.pop("text").split()
            for request in doc.pop("requests"):
                range_row = (
                    doc
                    | request
                    | {
                        "words": hash_byte_strings(
                            words[request["start"] : request["stop"]]
                        ).tobytes()
                    }
                )
                if request["shard"] == _BROADCAST_SHARD:
                    output_shard = {
                        "shard": (doc["doc_id"] + doc["text_hash"]) % shards
                    }
                    output_rows += _find_matching_spans(
                        SuffixAutomaton(*broadcast_automaton.value),
                        range_row | output_shard,
                        min_words,
                    )
                else:
                    output_rows.append(range_row)
        yield pa.RecordBatch.from_pylist(output_rows, _RANGES_SCHEMA)


def _match_shard(ranges: pa.Table, min_words: int, automaton_words: int) -> pa.Table:
    rows = ranges.sort_by("doc_id").to_pylist()
    references, readers, spans = (
        [row for row in rows if row["role"] == role] for role in range(3)
    )
    for passages in _batch_references(references, min_words - 1, automaton_words):
        automaton = SuffixAutomaton.of(passages)
        for reader in readers:
            spans += _find_matching_spans(automaton, reader, min_words)
    return pa.Table.from_pylist(spans, _SPANS_SCHEMA)


def _batch_references(
    references: Sequence[dict], overlap: int, max_words: int
) -> Iterator[list[tuple[int, list[int]]]]:
    """Yield batches of references that each fit one automaton, splitting long references into overlapping parts."""
    batch, batch_words = [], 0
    for reference in references:
        words = np.frombuffer(reference["words"], np.uint64)
        for start in range(0, len(words) - overlap, max_words):
            part = words[start : start + max_words + overlap].tolist()
            if batch and batch_words + len(part) > max_words:
                yield batch
                batch, batch_words = [], 0
            batch.append((reference["doc_id"], part))
            batch_words += len(part)
    if batch:
        yield batch


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans for each text.

    With starts and stops sorted independently, there is a gap wherever a start exceeds the previous stop.
    """
    starts, stops = F.col("starts"), F.col("stops")
    merged_starts = F.filter(
        starts,
        lambda start, index: F.coalesce(start > F.get(stops, index - 1), F.lit(True)),
    )
    merged_stops = F.filter(
        stops,
        lambda stop, index: F.coalesce(stop < F.get(starts, index + 1), F.lit(True)),
    )
    spans = F.zip_with(
        merged_starts,
        merged_stops,
        lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
    )
    grouped = matches.groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("start", "stop")).alias("found")
    )
    sorted_bounds = with_columns_evaluated_once(
        grouped, starts=F.sort_array("found.start"), stops=F.sort_array("found.stop")
    )
    return sorted_bounds.select("doc_id", "text_hash", spans.alias("spans"))


def _remove_spans(text: Column, spans: Column) -> Column:
    def join_gaps(words: Column) -> Column:
        def extract_gap_text(start: Column, stop: Column) -> Column:
            # Inside a lambda, slice would copy the entire word array for every gap.
            gap_words = F.transform(
                F.sequence(start, stop - 1), lambda index: words[index]
            )
            return F.when(start < stop, F.array_join(gap_words, ""))

        gaps = F.zip_with(
            F.concat(F.array(F.lit(0)), spans["stop"].cast("array<int>")),
            F.concat(spans["start"].cast("array<int>"), F.array(F.size(words))),
            extract_gap_text,
        )
        return F.array_join(gaps, "")

    return bind_once(F.regexp_extract_all(text, F.lit(r"\S+\s*"), 0), join_gaps)
