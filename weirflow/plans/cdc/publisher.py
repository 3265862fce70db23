"""Publish records from Spark tasks to a pluggable sink, in bounded batches and with retries.

A record in retry backoff is queued while subsequent records are sent. It can therefore arrive after later
records with the same key, so consumers must order changes by ``lsn`` and ``seq``.
"""

from __future__ import annotations

import heapq
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from weirflow.operators.packing import BatchLimits, batch_spans
from weirflow.plans.cdc.retries import RetryPolicy, is_retriable
from weirflow.plans.cdc.routing import MAX_INFLIGHT_BYTES, KeyPolicy, with_routing
from weirflow.session import get_parallelism
from weirflow.sources.micro_batches import BatchId

ATTEMPT_SCHEMA = (
    "slot string, seq bigint, lsn bigint, partition_key string, record_size bigint, attempt int, "
    "attempted_at timestamp, call_failed boolean, error_code string, error_message string, payload binary"
)
NEVER_SENT = 0

_OUTCOME = pa.struct(
    {
        "attempt": pa.int32(),
        "attempted_at": pa.timestamp("us", "UTC"),
        "call_failed": pa.bool_(),
        "error_code": pa.string(),
        "error_message": pa.string(),
        "is_dropped": pa.bool_(),
    }
)


class Failure(NamedTuple):
    """Error details for a rejected record. ``call_failed`` indicates that the entire request failed."""

    code: str | None
    message: str | None = None
    call_failed: bool = False


class SinkBrokenError(RuntimeError):
    """Raised when a sink cannot determine which records were persisted. Fails the task so Spark retries the lane."""


class Lane(NamedTuple):
    """Identifies the partition of a micro-batch processed by a single task."""

    batch: BatchId
    number: int


Send = Callable[[pa.RecordBatch, int], Sequence[Failure | None]]

_OVER_BUDGET_FAILURE = Failure(
    "OverBudget", "The record is too large to be held in flight."
)


class Sink(ABC):
    """A destination for change records. Sinks are pickled and sent to executors, so create connections in ``open``.

    Attributes:
        orders_by_arrival: By default, records are range-partitioned evenly by ``seq``, spreading hot keys across
            lanes. Sinks that rely on arrival order can set this to route all of a micro-batch's records with
            the same slot and partition key through one lane, regardless of skew.
    """

    orders_by_arrival = False

    def prepare(self, records: DataFrame) -> DataFrame:
        """Add the columns required by ``send`` so that they are computed in Spark rather than Python."""
        return records

    @abstractmethod
    def open(self, lane: Lane) -> AbstractContextManager[Send]:
        """Yield a ``send(records, attempt)`` function that returns a ``Failure`` or ``None`` per record.

        Records contain the event columns, including ``partition_key`` and ``payload``. An exception fails
        the entire request; the error code is its ``code`` attribute, falling back to its class name.
        Accepted records must be durable once the context manager exits.
        """


def publish(
    events: DataFrame,
    sink: Sink,
    key_policy: KeyPolicy = KeyPolicy(),
    limits: BatchLimits = BatchLimits(),
    retry: RetryPolicy = RetryPolicy(),
    batch: BatchId | None = None,
    max_inflight_bytes: int = MAX_INFLIGHT_BYTES,
) -> DataFrame:
    """Publish ``events`` to ``sink`` and return the attempt log. Only attempts that drop a record include its payload.

    Records larger than ``max_inflight_bytes`` are dropped with attempt ``NEVER_SENT``, and a lane applies backpressure
    while its retry queue exceeds that size. Records are sent whenever the result is evaluated, so write it once
    and read it back. Delivery is at-least-once because Spark retries lost tasks.
    """
    num_partitions, batch = get_parallelism(events.sparkSession), batch or BatchId(
        time.time_ns() // 1000, 0
    )
    if sink.orders_by_arrival:
        records = with_routing(events, key_policy).repartition(
            num_partitions, "slot", "partition_key"
        )
    else:
        records = with_routing(
            events.repartitionByRange(num_partitions, "seq"), key_policy
        )

    def send_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with sink.open(Lane(batch, TaskContext.get().partitionId())) as send:
            sender = _Sender(send, limits, retry, max_inflight_bytes)
            for record_batch in record_batches:
                sender.send(record_batch)
                yield from sender.take_log()
            sender.resend(until_bytes=0)
            yield from sender.take_log()

    prepared = sink.prepare(records.drop("key_source", "is_hashed"))
    return prepared.sortWithinPartitions("seq").mapInArrow(
        send_partition, ATTEMPT_SCHEMA
    )


@dataclass(order=True)
class _PendingRetry:
    due: float
    attempt: int
    size: int
    records: pa.RecordBatch = field(compare=False)


class _Sender:
    """Send one lane's records, manage its retry queue and record the outcome of every attempt."""

    def __init__(
        self,
        send: Send,
        limits: BatchLimits,
        retry: RetryPolicy,
        max_inflight_bytes: int,
    ) -> None:
        self._send = send
        self._limits = limits
        self._retry = retry
        self._budget = max_inflight_bytes
        self._waiting: list[_PendingRetry] = []
        self._waiting_bytes = 0
        self._tried: list[pa.RecordBatch] = []
        self._outcomes: list[tuple] = []

    def send(self, records: pa.RecordBatch) -> None:
        """Make the first publish attempt for each record, dropping oversized records."""
        if (is_oversized := records["record_size"].to_numpy() > self._budget).any():
            self._settle(
                records.filter(is_oversized),
                NEVER_SENT,
                [_OVER_BUDGET_FAILURE] * is_oversized.sum(),
            )
            records = records.filter(~is_oversized)
        ends = self._limits.ends(
            records["record_size"].to_numpy(),
            records["arrival_ts"].cast(pa.int64()).to_numpy(),
        )
        for start, end in batch_spans(ends, 0, len(records)):
            self.resend(until_bytes=self._budget)
            self._try(records.slice(start, end - start), 1)

    def resend(self, until_bytes: int) -> None:
        """Send retries that are due, blocking for more only while the queue size exceeds ``until_bytes``."""
        while self._waiting and (
            self._waiting_bytes > until_bytes
            or self._waiting[0].due <= time.monotonic()
        ):
            pending = heapq.heappop(self._waiting)
            self._waiting_bytes -= pending.size
            time.sleep(max(0.0, pending.due - time.monotonic()))
            self._try(pending.records, pending.attempt)

    def take_log(self) -> Iterator[pa.RecordBatch]:
        """Yield and clear the attempts recorded since the last call."""
        if self._tried:
            records = pa.concat_batches(self._tried)
            *outcome_cols, is_dropped = pa.array(self._outcomes, _OUTCOME).flatten()
            self._tried, self._outcomes = [], []
            names = ["slot", "seq", "lsn", "partition_key", "record_size"]
            columns = [
                *records.select(names).columns,
                *outcome_cols,
                pc.if_else(is_dropped, records["payload"], None),
            ]
            yield pa.record_batch(columns, [*names, *_OUTCOME.names[:-1], "payload"])

    def _try(self, records: pa.RecordBatch, attempt: int) -> None:
        self._settle(records, attempt, _send_batch(self._send, records, attempt))

    def _settle(
        self, records: pa.RecordBatch, attempt: int, results: Sequence[Failure | None]
    ) -> None:
        now_us, retry_indices = time.time_ns() // 1000, []
        self._tried.append(records)
        for index, failure in enumerate(results):
            if failure is None:
                self._outcomes.append((attempt, now_us, False, None, None, False))
                continue
            is_dropped = attempt >= self._retry.max_attempts or not is_retriable(
                failure.code, failure.message
            )
            # A record-level failure without an error code would be treated as a success in the attempt log.
            error_code = (
                failure.code if failure.call_failed else failure.code or "UnknownError"
            )
            self._outcomes.append(
                (
                    attempt,
                    now_us,
                    failure.call_failed,
                    error_code,
                    failure.message,
                    is_dropped,
                )
            )
            if not is_dropped:
                retry_indices.append(index)
        if retry_indices:
            retry_batch = records.take(retry_indices)
            size = pc.sum(retry_batch["record_size"]).as_py()
            due = time.monotonic() + self._retry.wait_seconds(attempt)
            heapq.heappush(
                self._waiting, _PendingRetry(due, attempt + 1, size, retry_batch)
            )
            self._waiting_bytes += size


def _send_batch(
    send: Send, records: pa.RecordBatch, attempt: int
) -> Sequence[Failure | None]:
    try:
        results = send(records, attempt)
    except SinkBrokenError:
        raise
    except Exception as error:
        return [
            Failure(str(getattr(error, "code", type(error).__name__)), str(error), True)
        ] * len(records)
    if len(results) != len(records):
        return [
            Failure(
                "IncompleteReply",
                f"{len(results)} answers for {len(records)} records",
                True,
            )
        ] * len(records)
    return results
