"""Test tables, keyed merges, compaction, micro-batch partitions, replays and working directories."""

import shutil
import uuid
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import StreamingSource, timestamp_at, create_df, collect_sorted_rows
from weirflow.operators import compaction
from weirflow.operators.compaction import DailyTable
from weirflow.operators.merge import DuplicateKeyError, KeyedTable
from weirflow.sources.filesystem import SharedPath
from weirflow.sources.micro_batches import BatchId, append_batch
from weirflow.sources.replay import (
    WEEK,
    Replay,
    release_slices,
    compute_time_boundaries,
)
from weirflow.sources.tables import Table
from weirflow.streaming.runner import await_query
from weirflow.streaming.sinks import start_append_sink, start_foreach_batch_sink
from weirflow.streaming.state import BatchStateStore
from weirflow.workspace import working_scope, create_working_table

SECONDS_PER_DAY = 86_400
SCHEMA = "id int, version int, note string"


@pytest.fixture(params=["path", "catalog"])
def table(spark, tmp_path, request):
    return Table.within(
        spark,
        str(tmp_path) if request.param == "path" else "default",
        f"t{uuid.uuid4().hex}",
    )


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_upsert_replaces_matched_inserts_new_and_preserves_other_rows(spark, table):
    target = KeyedTable(table, ["id"])
    source_df = create_df(
        spark, SCHEMA, [(2, 0, None), (3, 0, "new"), (None, 0, "no id")]
    )

    target.upsert(
        create_df(spark, SCHEMA, [(1, 1, "kept"), (2, 1, "old"), (None, 1, "old")])
    )
    target.upsert(source_df)
    target.upsert(source_df)

    assert collect_sorted_rows(target.read()) == [
        (None, 0, "no id"),
        (1, 1, "kept"),
        (2, 0, None),
        (3, 0, "new"),
    ]


def test_replace_overwrites_table_and_allows_subsequent_merges(spark, table):
    target = KeyedTable(table, ["id"])

    target.merge(create_df(spark, SCHEMA, [(key, 0, "old") for key in range(20)]))
    target.merge(create_df(spark, SCHEMA, [(30, 0, "waiting")]))
    target.replace(create_df(spark, SCHEMA, [(key, 1, "") for key in range(4)]))
    target.merge(create_df(spark, SCHEMA, [(0, 2, "")]))

    assert collect_sorted_rows(target.read().select("id", "version")) == [
        (0, 2),
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_ordered_merge_keeps_latest_version_before_and_after_compaction(spark, table):
    target = KeyedTable(table, ["id"], ["version"])
    target.merge(create_df(spark, SCHEMA, [(1, 5, "newer"), (2, 1, "older")]))
    target.merge(create_df(spark, SCHEMA, [(1, 4, "older"), (2, 2, "newer")]))
    assert collect_sorted_rows(target.read()) == [(1, 5, "newer"), (2, 2, "newer")]

    report = target.compact()
    target.merge(create_df(spark, SCHEMA, [(2, 2, "tied, but later")]))

    assert (report.rows_before, report.rows_after) == (4, 2)
    assert collect_sorted_rows(table.read().select("id", "note")) == [
        (1, "newer"),
        (2, "newer"),
    ]
    assert collect_sorted_rows(target.read()) == [
        (1, 5, "newer"),
        (2, 2, "tied, but later"),
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_merge_write_size_is_independent_of_table_size(spark, tmp_path):
    def generate_df(row_count, note):
        return spark.range(0, row_count, 1, 2).select(
            "id", F.sha1(F.concat_ws(note, "id", "id")).alias("note")
        )

    def measure_bytes_written(target_row_count):
        table_dir = tmp_path / str(target_row_count)
        target = KeyedTable(Table(spark, str(table_dir)), ["id"])
        target.merge(generate_df(0, "none"))
        assert not table_dir.exists()
        target.merge(generate_df(target_row_count, "old"))
        files_before = list_parquet_files(table_dir)
        target.merge(generate_df(0, "none"))
        assert list_parquet_files(table_dir) == files_before
        target.merge(generate_df(1500, "new"))
        assert files_before < list_parquet_files(table_dir)
        assert target.read().count() == target_row_count
        return sum(
            path.stat().st_size for path in list_parquet_files(table_dir) - files_before
        )

    assert measure_bytes_written(2_000) == measure_bytes_written(100_000)


def test_upsert_rejects_duplicate_source_keys(spark, tmp_path):
    with pytest.raises(DuplicateKeyError):
        KeyedTable(Table(spark, str(tmp_path)), ["id"]).upsert(
            create_df(spark, SCHEMA, [(1, 1, "")] * 2)
        )


class TestDailyTable:
    @staticmethod
    def append(table, batch_number, *offsets_seconds):
        rows = [
            (None if offset is None else timestamp_at(offset),)
            for offset in offsets_seconds
        ]
        table.append(
            create_df(table.table.spark, "time timestamp", rows).coalesce(1),
            BatchId(7, batch_number),
        )

    @staticmethod
    def days(table):
        return [
            day
            for (day,) in collect_sorted_rows(
                table.read().select(F.dayofmonth("event_date"))
            )
        ]

    def test_compaction_rewrites_only_partitions_with_new_rows(self, table):
        daily_table = DailyTable(table, "time")
        self.append(daily_table, 0, 0, 0, None)
        self.append(daily_table, 1, 1, SECONDS_PER_DAY)
        self.append(daily_table, 2, 2)
        self.append(daily_table, 3, SECONDS_PER_DAY)
        report = daily_table.compact()
        files_before = set(table.read().inputFiles())

        self.append(daily_table, 3, SECONDS_PER_DAY)
        self.append(daily_table, 4, SECONDS_PER_DAY + 1)
        assert self.days(daily_table) == [None, 10, 10, 10, 10, 11, 11, 11]
        daily_table.compact()

        assert report == compaction.CompactionReport(4, 7, 3, 7, leftovers=[])
        assert self.days(daily_table) == [None, 10, 10, 10, 10, 11, 11, 11]
        assert [
            Path(path).parent.name
            for path in files_before - set(table.read().inputFiles())
        ] == ["event_date=2024-01-11"]

    def test_compaction_interrupted_during_partition_swap_loses_no_data(
        self, spark, tmp_path, monkeypatch
    ):
        daily_table = DailyTable(Table(spark, str(tmp_path)), "time")
        self.append(daily_table, 0, 0, SECONDS_PER_DAY)
        daily_table.compact()
        self.append(daily_table, 1, 1)

        def delete_partition_and_fail(*_):
            shutil.rmtree(tmp_path / "event_date=2024-01-10")
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "replace_partitions", delete_partition_and_fail)
            daily_table.compact()
        assert self.days(daily_table) == [10, 10, 11]
        daily_table.compact()

        assert self.days(daily_table) == [10, 10, 11]
        assert daily_table.table.read().count() == 3

    def test_compaction_reports_but_does_not_delete_batches_from_other_runs(
        self, spark, tmp_path
    ):
        daily_table = DailyTable(Table(spark, str(tmp_path)), "time")
        self.append(daily_table, 0, 0)
        compaction._written_by_this_run.clear()

        (leftover_path,) = daily_table.compact().leftovers

        assert list_parquet_files(Path(leftover_path))
        assert self.days(daily_table) == [10]


def test_retried_micro_batch_overwrites_previous_attempt(spark, table):
    append_batch(table, create_df(spark, SCHEMA, [(1, 0, "first")]), BatchId(7, 0))
    append_batch(table, create_df(spark, SCHEMA, [(2, 0, "failed try")]), BatchId(7, 1))
    written_df = append_batch(
        table, create_df(spark, SCHEMA, [(2, 0, "second")]), BatchId(7, 1)
    )

    assert collect_sorted_rows(written_df) == [(2, 0, "second")]
    assert collect_sorted_rows(table.read()) == [
        (1, 0, "first", 7, 0),
        (2, 0, "second", 7, 1),
    ]


def test_new_checkpoint_preserves_previously_written_batches(
    spark, table, tmp_path, once
):
    for key in (1, 2):
        source = StreamingSource(spark, tmp_path / f"in{key}", SCHEMA)
        source.add((key, 0, ""))
        options = replace(once, checkpoint=f"{tmp_path}/checkpoint{key}")
        await_query(
            start_foreach_batch_sink(
                source.table.stream(), partial(append_batch, table), "copy", options
            )
        )

    assert collect_sorted_rows(table.read().select("id", "micro_batch")) == [
        (1, 0),
        (2, 0),
    ]


def test_chained_append_sinks_deliver_rows_exactly_once(spark, table, tmp_path, once):
    source = StreamingSource(spark, tmp_path / "in", SCHEMA)
    downstream_table = Table(spark, f"{tmp_path}/copy")

    for key in (1, 2):
        source.add((key, 0, ""))
        await_query(start_append_sink(source.table.stream(), table, "first", once))
        await_query(start_append_sink(table.stream(), downstream_table, "second", once))

    assert collect_sorted_rows(downstream_table.read()) == [(1, 0, ""), (2, 0, "")]


def test_previous_state_is_preserved_for_micro_batch_retry(spark, tmp_path):
    state_store = BatchStateStore(str(tmp_path), "id int")
    assert state_store.before(spark, 0).isEmpty()

    for batch_id in range(3):
        state_store.save(create_df(spark, "id int", [(batch_id,)]), batch_id)

    assert collect_sorted_rows(state_store.before(spark, 2)) == [(1,)]


def test_replay_emits_each_row_once_in_order(spark):
    replay = Replay(
        create_df(spark, "id bigint", [(5,), (None,), (1,), (3,), (3,)]),
        "id",
        cuts=[3, 4, 5],
    )

    snapshots = [
        (is_last, [key for (key,) in collect_sorted_rows(replay.inbox.read())])
        for is_last in release_slices(replay)
    ]

    intermediate_snapshot = (False, [None, 1, 3, 3])
    assert snapshots == [
        (False, [None, 1]),
        intermediate_snapshot,
        intermediate_snapshot,
        (True, [None, 1, 3, 3, 5]),
    ]


def test_replay_of_unsorted_rows_has_bounded_file_count(spark):
    unsorted_df = spark.range(0, 2000, 1, 16).select(
        F.pmod(F.hash("id"), F.lit(20)).alias("turn")
    )
    replay = Replay(unsorted_df, "turn", cuts=range(1, 20))
    for index in range(replay.slices):
        replay.release(index)

    assert len(replay.inbox.read().inputFiles()) <= 16 + 20


def test_time_boundaries_are_calendar_aligned_and_skip_empty_periods(spark):
    timestamps_df = create_df(
        spark,
        "time timestamp",
        [(timestamp_at(day * SECONDS_PER_DAY),) for day in (0, 4, 5, 30)] + [(None,)],
    )
    mondays = [timestamp_at(0) + timedelta(days) for days in (5, 26)]

    assert compute_time_boundaries(timestamps_df, "time", WEEK) == [
        monday.timestamp() * 1_000_000 for monday in mondays
    ]


def test_working_scope_cleans_up_only_its_own_tables(spark):
    outer_table = create_working_table(spark, "outside")
    outer_table.append(spark.range(1))
    with working_scope():
        scoped_table = create_working_table(spark, "inside")
        scoped_table.append(spark.range(1))

    assert outer_table.exists()
    assert not SharedPath(spark, scoped_table.location).has_data()
