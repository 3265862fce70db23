"""Build source row history: row versions, the latest write to each column, and key lineage.

Unlike full-row replication, these operations would double-count replayed changes, so events are deduplicated first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirflow.operators.chains import resolve_chain_origins
from weirflow.operators.running import (
    max_before,
    min_after,
    running_count,
    with_running_aggregates,
)
from weirflow.plans.cdc import rows
from weirflow.plans.cdc.frames import EVENT_KEY, LOG_ORDER, payload_digest
from weirflow.plans.cdc.rows import SOURCE_ROW_KEY

_VACATED = "vacated"


def _deduplicate_changes(events: DataFrame, **derived_cols: Column) -> DataFrame:
    """Deduplicate keyed changes. ``derived_cols`` come from the payload, so they are identical across replays."""
    changes = rows.extract_keyed_changes(events).withColumns(derived_cols)
    grouped = changes.groupBy(
        *SOURCE_ROW_KEY,
        "lsn",
        payload_digest(),
        "change_kind",
        "moved_from",
        *derived_cols,
    )
    return grouped.agg(F.min("seq").alias("seq")).drop("payload_sha256")


def _expand_key_changes(changes: DataFrame) -> DataFrame:
    """Emit each change under its row key, plus a ``vacated`` tombstone under the old key if the key changed."""
    change = F.struct("row_key", "change_kind")
    tombstone = F.struct(
        F.col("moved_from").alias("row_key"), F.lit(_VACATED).alias("change_kind")
    )
    other_cols = [
        name for name in changes.columns if name not in ("row_key", "change_kind")
    ]
    moved_to = F.when(F.col("moved_from").isNotNull(), F.col("row_key")).alias(
        "moved_to"
    )
    return changes.select(
        *other_cols, moved_to, F.inline(F.array(change, tombstone))
    ).filter(F.col("row_key").isNotNull())


def _is_upsert() -> Column:
    return F.col("change_kind").isin("insert", "update")


def build_row_versions(events: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per insert or update, with its version, valid LSN range and end reason."""
    changes = _expand_key_changes(
        _deduplicate_changes(events, row_text=rows.row_text())
    )
    end_reason = (
        F.when(_is_upsert(), "replaced")
        .when(F.col("change_kind") == "delete", "deleted")
        .otherwise("moved")
    )
    next_change = min_after(F.struct(*LOG_ORDER, end_reason.alias("ending")))
    versioned = with_running_aggregates(
        changes.select(*SOURCE_ROW_KEY, *LOG_ORDER, "change_kind", "row_text"),
        SOURCE_ROW_KEY,
        LOG_ORDER,
        {"version_no": running_count(_is_upsert()), "next": next_change},
    )
    return versioned.filter(_is_upsert()).select(
        *EVENT_KEY,
        "table_name",
        "row_key",
        "version_no",
        F.col("lsn").alias("valid_from_lsn"),
        F.col("next.lsn").alias("valid_to_lsn"),
        F.col("next.ending").alias("ended_by"),
        "row_text",
    )


def apply_partial_updates(events: DataFrame) -> DataFrame:
    """Return each row's current column values, applying updates only to the columns they include.

    Any change other than an in-place update resets the row. A reset is recorded as a write with a null column
    name, and a column is retained if its latest write is no older than the latest reset.
    """
    changes = _expand_key_changes(
        _deduplicate_changes(events, cells=rows.image_cells())
    )
    is_in_place = (F.col("change_kind") == "update") & F.col("moved_from").isNull()
    cells = F.when(_is_upsert(), F.col("cells")).otherwise(F.array())
    writes = changes.select(
        *SOURCE_ROW_KEY,
        *LOG_ORDER,
        F.inline(
            F.when(is_in_place, cells).otherwise(F.concat(cells, F.array(F.lit(None))))
        ),
    )
    latest_writes = writes.groupBy(*SOURCE_ROW_KEY, "name").agg(
        F.max(F.struct(*LOG_ORDER, "text")).alias("write")
    )
    # After aggregation, each window partition has one entry per table column, regardless of how often the row changed.
    latest_reset = F.max(F.when(F.col("name").isNull(), F.col("write"))).over(
        Window.partitionBy(*SOURCE_ROW_KEY)
    )
    is_current = F.col("name").isNotNull() & (
        F.col("wipe").isNull() | (F.col("write") >= F.col("wipe"))
    )
    return (
        latest_writes.withColumn("wipe", latest_reset)
        .filter(is_current)
        .select(
            *SOURCE_ROW_KEY,
            F.col("name").alias("column_name"),
            F.col("write.text").alias("column_value"),
            F.col("write.lsn").alias("set_lsn"),
        )
    )


def check_change_sequence(
    events: DataFrame, expected: Sequence[str] = ("insert", "update", "delete")
) -> DataFrame:
    """Check whether each source row has the ``expected`` change kinds in order, not necessarily consecutively."""
    changes = _deduplicate_changes(events).drop("moved_from")
    agg_passes = []
    matches_prefix = F.col("change_kind") == expected[0]
    for step, kind in enumerate(expected[1:]):
        agg_passes.append({f"past_step_{step}": max_before(matches_prefix)})
        matches_prefix = F.col(f"past_step_{step}") & (F.col("change_kind") == kind)
    log_position = F.struct(*LOG_ORDER)
    return (
        with_running_aggregates(changes, SOURCE_ROW_KEY, LOG_ORDER, *agg_passes)
        .groupBy(*SOURCE_ROW_KEY)
        .agg(
            F.count("*").alias("change_count"),
            F.min_by("change_kind", log_position).alias("first_kind"),
            F.max_by("change_kind", log_position).alias("last_kind"),
            (F.count_if(matches_prefix) > 0).alias("has_sequence"),
        )
    )


def build_key_lineage(events: DataFrame) -> DataFrame:
    """Return each key change with the row's original key and the number of key changes so far.

    A key change links to an earlier one if that was the latest change to create, delete or vacate its old key.
    """
    changes = _deduplicate_changes(events).filter(
        (F.col("change_kind") != "update") | F.col("moved_from").isNotNull()
    )
    key_event = F.struct(
        *LOG_ORDER, (F.col("change_kind") == "update").alias("moved_in")
    )
    history = with_running_aggregates(
        _expand_key_changes(changes),
        SOURCE_ROW_KEY,
        LOG_ORDER,
        {"previous": max_before(key_event)},
    )
    edges = history.filter(F.col("change_kind") == _VACATED).select(
        F.struct(*EVENT_KEY).alias("node"),
        F.when(F.col("previous.moved_in"), F.struct("slot", "previous.seq")).alias(
            "parent"
        ),
        F.col("moved_from").alias("origin"),
        "table_name",
        "moved_from",
        "moved_to",
    )
    return resolve_chain_origins(edges).select(
        "node.*",
        "table_name",
        F.col("moved_from").alias("old_key"),
        F.col("moved_to").alias("row_key"),
        F.col("origin").alias("origin_key"),
        F.col("depth").alias("hop_count"),
    )
