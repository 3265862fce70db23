"""Pack document pieces into as few training sequences as possible.

Only the length histogram is collected to the driver, and the resulting plan is similarly small. Each piece is then
assigned a slot based on its length and its rank among pieces of that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.llm.batches import materialize_in_small_batches
from weirflow.llm.columns import restore_input_row, pack_input_row
from weirflow.llm.packing_plan import Layout, plan_layouts
from weirflow.llm.prefix_sums import with_exclusive_prefix_sum

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def pack_pieces(
    pieces: DataFrame, capacity: int, large_share: float = 1 / 3, groups: int = 256
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Sequences are filled contiguously from offset 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length, including
    null, raises an error. ``large_share`` and ``groups`` are passed to ``plan_layouts``. Pieces of equal length are
    assigned slots in id hash order, and duplicate rows each get their own slot. Empty input returns no rows.
    Other columns pass through unless an output column has the same name.
    """
    spark = pieces.sparkSession
    length = F.zeroifnull("length").cast("bigint").alias("length")
    sort_key = F.xxhash64("doc_id", "piece").alias("draw")
    materialized_df = materialize_in_small_batches(
        pack_input_row(pieces, length, sort_key), "pieces"
    )
    histogram = dict(materialized_df.groupBy("length").count().take(capacity + 1))
    slots_df = spark.createDataFrame(
        _build_slot_table(plan_layouts(histogram, capacity, large_share, groups))
    )
    counts_df = spark.createDataFrame(
        _table(("length", "same_length"), list(histogram.items()))
    )

    ranked_df = with_exclusive_prefix_sum(
        materialized_df.join(F.broadcast(counts_df), "length"),
        "length",
        "same_length",
        ["draw"],
        F.lit(1),
    )
    assigned_df = ranked_df.join(F.broadcast(slots_df), "length").filter(
        "first_rank <= total_before AND total_before < end_rank"
    )
    position_cols = {
        "sequence_id": F.expr(
            "first_sequence + (total_before - first_rank) div per_sequence"
        ),
        "offset": F.expr(
            "first_offset + (total_before - first_rank) % per_sequence * length"
        ),
    }
    return restore_input_row(assigned_df.withColumns(position_cols), *position_cols)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _build_slot_table(layouts: Sequence[Layout]) -> pa.Table:
    """Build a lookup table that maps each length's rank ranges to sequences and offsets."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for slots, copies in layouts:
        offset = 0
        for length, per_sequence in slots:
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_sequence * copies,
                    first_sequence,
                    per_sequence,
                    offset,
                )
            )
            next_rank[length] += per_sequence * copies
            offset += per_sequence * length
        first_sequence += copies
    return _table(_SLOT_COLUMNS, rows)


def _table(names: Sequence[str], rows: Sequence[Sequence[int]]) -> pa.Table:
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], pa.int64())
            for index, name in enumerate(names)
        }
    )
