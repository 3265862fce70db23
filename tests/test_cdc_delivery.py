"""Tests for publishing, forwarding and dead letters. The sink errors and malformed frames are synthetic."""

import hashlib
import json
import subprocess
import sys
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.errors import PythonException, StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    StreamingSource,
    assert_tail_summary,
    timestamp_at,
    make_data_frame,
    create_events_df,
    create_df,
    make_keepalive_frame,
    collect_sorted_rows,
    fetch_sql_rows,
)
from weirflow.operators.packing import BatchLimits
from weirflow.plans.cdc import (
    delivery,
    failure_model,
    folder_sink,
    frames,
    queries,
    retries,
    sql,
)
from weirflow.plans.cdc.folder_sink import FolderSink
from weirflow.plans.cdc.forwarder import Forwarder
from weirflow.plans.cdc.publisher import Failure, Sink, publish
from weirflow.plans.cdc.retries import RetryPolicy
from weirflow.plans.cdc.routing import KeyPolicy
from weirflow.session import register_module_by_value
from weirflow.sources.inputs import load
from weirflow.sources.tables import Table
from weirflow.streaming.runner import await_query

register_module_by_value(__name__)

STATIC_KEY_POLICY = KeyPolicy("fallback", "static", "k")
FAST_RETRY_POLICY = RetryPolicy(backoff_ms=1)


class ScriptedSink(Sink):
    """A fake sink that responds based on each payload and logs every call's ``seq`` values to one file per lane."""

    orders_by_arrival = True

    def __init__(self, folder: Path):
        folder.mkdir()
        self.folder = folder

    @contextmanager
    def open(self, lane):
        calls = []

        def send(records, attempt):
            calls.append(records["seq"].to_pylist())
            payloads = records["payload"].to_pylist()
            if b"hang up" in payloads:
                raise ConnectionError("The line went dead.")
            if b"deny" in payloads:
                raise PermissionError("Access denied.")
            responses = {
                b"invalid": Failure("ValidationException"),
                b"busy": Failure("Throttled"),
            }
            responses[b"busy once"] = Failure("Throttled") if attempt == 1 else None
            return [
                responses.get(payload) for payload in payloads if payload != b"ignore"
            ]

        yield send
        (self.folder / uuid.uuid4().hex).write_text(json.dumps(calls))

    def calls(self):
        return [
            call
            for path in self.folder.iterdir()
            for call in json.loads(path.read_text())
        ]


@pytest.fixture
def sink(tmp_path):
    return ScriptedSink(tmp_path / "sink")


def test_retries_only_retriable_failures(spark, sink):
    payloads = [
        b"ok",
        b"busy once",
        b"invalid",
        b"busy",
        b"ok",
        b"deny",
        b"hang up",
        b"ok",
        b"ignore",
    ]
    events_df = create_events_df(spark, *((0, payload) for payload in payloads))

    final_attempts_df = delivery.final_attempts(
        publish(
            events_df,
            sink,
            STATIC_KEY_POLICY,
            BatchLimits(max_records=2),
            FAST_RETRY_POLICY,
        )
    )

    assert collect_sorted_rows(
        final_attempts_df.select("seq", "final_attempt", "drop_reason", "payload")
    ) == [
        (1, 1, None, None),
        (2, 2, None, None),
        (3, 1, "non_retriable_record_error", b"invalid"),
        (4, 3, "retry_exhausted_record_error", b"busy"),
        (5, 1, "non_retriable_exception", b"ok"),
        (6, 1, "non_retriable_exception", b"deny"),
        (7, 3, "retry_exhausted_exception", b"hang up"),
        (8, 3, "retry_exhausted_exception", b"ok"),
        (9, 3, "retry_exhausted_exception", b"ignore"),
    ]
    assert sorted(sink.calls()) == [
        [1, 2],
        [2],
        [3, 4],
        [4],
        [4],
        [5, 6],
        *[[7, 8]] * 3,
        *[[9]] * 3,
    ]


def test_failed_record_backs_off_without_blocking_other_records(spark, sink):
    events_df = create_events_df(spark, (0, b"busy once"), (0, b"ok"), (0, b"ok"))

    attempts_df = publish(
        events_df,
        sink,
        STATIC_KEY_POLICY,
        BatchLimits(max_records=1),
        RetryPolicy(backoff_ms=1000),
    )
    (failed_at,), (retried_at,) = collect_sorted_rows(
        attempts_df.filter("seq = 1").select("attempted_at")
    )

    assert sink.calls() == [[1], [2], [3], [1]]
    assert (retried_at - failed_at).total_seconds() >= 0.8


def test_lane_applies_backpressure_when_pending_retries_exceed_inflight_limit(
    spark, sink
):
    events_df = create_events_df(
        spark, (0, b"busy once"), (0, b"busy once"), (0, b"ok")
    )

    publish(
        events_df,
        sink,
        STATIC_KEY_POLICY,
        BatchLimits(max_records=2),
        max_inflight_bytes=15,
    ).collect()

    assert sink.calls() == [[1, 2], [1, 2], [3]]


def test_hot_key_is_distributed_across_lanes(spark, sink):
    sink.orders_by_arrival = Sink.orders_by_arrival

    publish(
        create_events_df(spark, *[(0, b"ok")] * 40), sink, STATIC_KEY_POLICY
    ).collect()

    assert sorted(map(len, sink.calls())) == [10] * 4


def test_batches_flush_at_byte_limit_and_deadline(spark, sink):
    events_df = create_events_df(
        spark, *((0, b"x" * size) for size in (9, 9, 1, 50, 1, 1, 1))
    )
    with_late_event_df = events_df.withColumn(
        "arrival_ts",
        F.when(F.col("seq") == 7, F.lit(timestamp_at(0.01))).otherwise(
            F.lit(timestamp_at(0))
        ),
    )

    publish(
        with_late_event_df, sink, STATIC_KEY_POLICY, BatchLimits(max_bytes=20)
    ).collect()

    assert sink.calls() == [[1, 2], [3], [4], [5, 6], [7]]


def test_is_retriable_expr_matches_python_implementation(spark):
    codes = [
        None,
        "",
        "AccessDeniedX",
        " ValidationException ",
        "ValidationExceptionX",
        "accessdenied",
        "Busy",
    ]
    failures = [
        (code, message)
        for code in codes
        for message in (None, "Try again", "Over 1MiB", "TOO LARGE")
    ]

    failures_df = create_df(spark, "code string, message string", failures)
    result_df = failures_df.withColumn(
        "retriable", retries.is_retriable_expr(F.col("code"), F.col("message"))
    )

    assert set(collect_sorted_rows(result_df)) == {
        (*failure, retries.is_retriable(*failure)) for failure in failures
    }


def test_backoff_doubles_up_to_its_cap():
    for attempt, seconds in {1: 0.1, 2: 0.2, 6: 3.2, 7: 5, 40: 5}.items():
        assert 0.8 * seconds <= RetryPolicy().wait_seconds(attempt) <= 1.2 * seconds


class TestForwarder:
    @pytest.fixture
    def feed(self, spark, tmp_path):
        feed = StreamingSource(spark, tmp_path / "frames", "replication_frames")
        initial_frames = [
            make_data_frame(10, b"ok"),
            make_keepalive_frame(99),
            make_data_frame(30, b"invalid"),
            b"junk",
            b"",
        ]
        feed.add(
            *(
                (seq, "a", timestamp_at(0), frame)
                for seq, frame in enumerate(initial_frames, 1)
            ),
            (6, "b", timestamp_at(0), make_data_frame(5, b"")),
        )
        return feed

    @pytest.fixture
    def forwarder(self, spark, sink, tmp_path):
        return Forwarder(spark, sink, f"{tmp_path}/books", retry=FAST_RETRY_POLICY)

    def test_ack_ids_and_frontiers_resume_after_restart(
        self, feed, forwarder, once, caplog
    ):
        await_query(forwarder.start(feed.table.stream(), once))
        feed.add(
            (7, "a", timestamp_at(1), make_data_frame(20, b"busy once")),
            (8, "a", timestamp_at(1), make_data_frame(40, b"ok")),
        )
        await_query(forwarder.start(feed.table.stream(), once))

        assert collect_sorted_rows(
            forwarder.ledger.read().select(
                "seq", "ack_id", "tries", "outcome", "frontier_lsn"
            )
        ) == [
            (1, 1, 1, "delivered", 10),
            (3, 2, 1, "dropped", 30),
            (6, 1, 1, "delivered", 5),
            (7, 3, 2, "delivered", 30),
            (8, 4, 1, "delivered", 40),
        ]
        assert collect_sorted_rows(forwarder.frontiers.read()) == [
            ("a", 2, 30, 3),
            ("a", 4, 40, 8),
            *[("b", 1, 5, 6)] * 2,
        ]
        assert collect_sorted_rows(
            forwarder.table("dead_letters").read().select("seq", "payload")
        ) == [(3, b"invalid")]
        assert collect_sorted_rows(
            forwarder.table("malformed").read().select("seq", "error_reason")
        ) == [(4, "unknown_tag")]
        assert (
            "Micro-batch 1 has 1 events below their slot's highest log position."
            in caplog.messages
        )

    def test_out_of_order_file_fails_query_before_publishing(
        self, feed, forwarder, sink, once
    ):
        await_query(forwarder.start(feed.table.stream(), once))
        feed.add((0, "a", timestamp_at(0), make_data_frame(5, b"ok")))

        with pytest.raises(StreamingQueryException, match="has seq 0 after 3"):
            await_query(forwarder.start(feed.table.stream(), once))
        assert [0] not in sink.calls()

    def test_does_not_ack_until_dead_letters_are_stored(self, feed, forwarder, once):
        blocking_file = Path(forwarder.namespace, "dead_letters")
        blocking_file.parent.mkdir()
        blocking_file.write_text("A file where the table's folder should be.")
        with pytest.raises(StreamingQueryException):
            await_query(forwarder.start(feed.table.stream(), once))
        assert not forwarder.frontiers.exists()

        blocking_file.unlink()
        await_query(forwarder.start(feed.table.stream(), once))

        assert collect_sorted_rows(forwarder.ledger.read().select("seq", "ack_id")) == [
            (1, 1),
            (3, 2),
            (6, 1),
        ]


def test_shards_contain_all_payloads_partitioned_by_key_and_in_order(
    spark, data_dir, duck
):
    expected_sql = f"""{sql.RECORDS}
        SELECT slot, seq, partition_key, row_number() OVER (PARTITION BY slot, partition_key ORDER BY seq), payload
        FROM records"""

    stored_rows = collect_sorted_rows(queries.publish_shards(spark, data_dir))

    expected_rows = [
        (*row[:4], hashlib.sha256(row[4]).hexdigest())
        for row in fetch_sql_rows(duck, expected_sql)
    ]
    assert [row[:3] + row[4:] for row in stored_rows] == expected_rows
    key_shard_pairs = {row[2:4] for row in stored_rows}
    assert set(Counter(key for key, _ in key_shard_pairs).values()) == {1}
    assert {shard for _, shard in key_shard_pairs} == set(range(16))


class CrashingSink(FolderSink):
    """A sink that fails each task's first attempt: before committing its files in odd lanes, after in even lanes."""

    @contextmanager
    def open(self, lane):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        with super().open(lane) as send:
            yield send
            if is_first_attempt and lane.number % 2:
                raise InterruptedError
        if is_first_attempt:
            raise InterruptedError


def test_folder_sink_writes_exactly_once_across_task_retries(spark, tmp_path):
    sink = CrashingSink(spark, f"{tmp_path}/my shards", shards=2)
    events_df = create_events_df(spark, *((lsn, b"x") for lsn in range(20)))

    attempts_df = Table(spark, f"{tmp_path}/attempts").replace(publish(events_df, sink))

    assert (
        collect_sorted_rows(sink.read(spark).select("seq"))
        == collect_sorted_rows(attempts_df.select("seq"))
        == collect_sorted_rows(events_df.select("seq"))
    )


def test_flush_failure_fails_task_instead_of_resending_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folder_sink, "_BUFFER_BYTES", 1)
    (tmp_path / "shard=0").write_text("A file where the shard's folder should be.")

    with pytest.raises(PythonException, match="SinkBrokenError"):
        publish(
            create_events_df(spark, (0, b"x")),
            FolderSink(spark, str(tmp_path), shards=1),
        ).collect()


def test_executors_do_not_need_the_library_installed(spark, tmp_path):
    serialized = cloudpickle.dumps(
        (FolderSink(spark, str(tmp_path)), BatchLimits(), RetryPolicy())
    )
    unpickle_script = "import pickle, sys; sys.modules['weirflow'] = None; pickle.load(sys.stdin.buffer)"

    subprocess.run(
        [sys.executable, "-c", unpickle_script], input=serialized, check=True
    )


def test_store_dead_letters_is_idempotent(spark, data_dir, duck, tmp_path):
    events_df = frames.events(load(spark, data_dir, "replication_frames"))
    dead_letters_df = delivery.dead_letters(
        events_df, load(spark, data_dir, "publish_attempts")
    )
    target = Table(spark, f"{tmp_path}/letters")

    for _ in range(2):
        delivery.store_dead_letters(dead_letters_df, target)

    assert collect_sorted_rows(target.read()) == fetch_sql_rows(duck, sql.DEAD_LETTERS)


def test_delivery_latency_quantiles_are_within_rank_tolerance(spark, data_dir, duck):
    latencies_sql = f"""{sql.OUTCOMES}
        SELECT slot, list(epoch_us(settled_at) - epoch_us(committed_at))
        FROM outcomes JOIN ({sql.ENVELOPE_COLUMNS}) USING (slot, seq)
        WHERE outcome = 'delivered' AND action IN ('I', 'U', 'D') AND committed_at IS NOT NULL GROUP BY slot"""

    actual = collect_sorted_rows(queries.delivery_latency_quantiles(spark, data_dir))

    for row, (slot, latencies) in zip(
        actual, fetch_sql_rows(duck, latencies_sql), strict=True
    ):
        assert row[:2] == (slot, len(latencies))
        assert_tail_summary(row[2:], latencies)


def test_failure_model_matches_l2_regularised_logistic_regression(
    spark, data_dir, duck
):
    examples_sql = f"""{sql.OUTCOMES}
        SELECT slot, seq, failed, arrival_ts < '2024-01-22', 1, ln(1 + octet_length(payload)), ln(burst),
            hour(arrival_ts) BETWEEN 9 AND 16
        FROM (SELECT *, count(*) OVER (PARTITION BY slot, date_trunc('second', arrival_ts)) AS burst FROM log)
        JOIN tries USING (slot, seq) WHERE attempt = 1"""
    examples = fetch_sql_rows(duck, examples_sql)
    x = np.array([row[4:] for row in examples if row[3]], dtype=float)
    y = np.array([row[2] for row in examples if row[3]], dtype=float)
    weights, ridge = np.zeros(4), np.diag([0, 0.001, 0.001, 0.001])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x / len(y) + ridge,
            x.T @ (p - y) / len(y) + ridge @ weights,
        )

    assert collect_sorted_rows(queries.publish_failure_model(spark, data_dir)) == [
        (*row[:3], pytest.approx(1 / (1 + np.exp(-np.dot(row[4:], weights))), abs=1e-7))
        for row in examples
        if not row[3]
    ]


def test_failure_model_returns_null_score_without_both_classes(spark):
    attempts_df = create_df(
        spark, "publish_attempts", [(1, "a", 1, timestamp_at(0), True, None, None)]
    )

    scored_df = failure_model.score_first_attempts(
        create_events_df(spark, (1, b"")), attempts_df, timestamp_at(0)
    )

    assert collect_sorted_rows(scored_df) == [("a", 1, True, None)]
