"""Listeners for the start, progress and termination events of a named streaming query."""

from __future__ import annotations

import json
import threading
from abc import abstractmethod
from datetime import UTC, datetime
from typing import Any, Self

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from weirflow.sources.inputs import INPUT_SCHEMAS
from weirflow.sources.tables import Table

_DELIVERY_TIMEOUT_SECONDS = 60


class NamedQueryListener(StreamingQueryListener):
    """Forwards only the events of the query ``query_name`` to ``on_event``.

    The listener is registered for the duration of a ``with`` block. Spark delivers events asynchronously,
    so exiting the block waits for the termination event of every run that has stopped.
    """

    def __init__(self, spark: SparkSession, query_name: str) -> None:
        self.query_name = query_name
        self._streams = spark.streams
        self._open_runs: set[str] = set()
        self._delivered = threading.Condition()

    @abstractmethod
    def on_event(self, kind: str, payload: dict[str, Any]) -> None:
        """Handle a ``started``, ``progress`` or ``terminated`` event. Never called concurrently."""

    def __enter__(self) -> Self:
        self._streams.addListener(self)
        return self

    def __exit__(self, *_exc_info: object) -> None:
        active_run_ids = {str(query.runId) for query in self._streams.active}
        with self._delivered:
            self._delivered.wait_for(
                lambda: self._open_runs <= active_run_ids, _DELIVERY_TIMEOUT_SECONDS
            )
        self._streams.removeListener(self)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.query_name:
            self._deliver(
                "started",
                {"id": str(event.id), "runId": str(event.runId), "name": event.name},
            )

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if event.progress.name == self.query_name:
            self._deliver("progress", json.loads(event.progress.json))

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if str(event.runId) in self._open_runs:
            self._deliver(
                "terminated",
                {
                    "id": str(event.id),
                    "runId": str(event.runId),
                    "exception": event.exception,
                },
            )

    def _deliver(self, kind: str, payload: dict[str, Any]) -> None:
        with self._delivered:
            if kind == "terminated":
                self._open_runs.discard(payload["runId"])
            else:
                self._open_runs.add(payload["runId"])
            self._delivered.notify_all()
            self.on_event(kind, payload)


class EventRecorder(NamedQueryListener):
    """Appends a query's events to a table with the ``listener_events`` schema, in batches of ``flush_every``."""

    def __init__(self, query_name: str, events: Table, flush_every: int = 60) -> None:
        super().__init__(events.spark, query_name)
        self._events = events
        self._flush_every = flush_every
        self._unwritten: list[dict[str, Any]] = []
        self._log_id = (
            (events.read().agg(F.max("log_id")).first()[0] or 0)
            if events.exists()
            else 0
        )

    def on_event(self, kind: str, payload: dict[str, Any]) -> None:
        self._log_id += 1
        self._unwritten.append(
            {
                "log_id": self._log_id,
                "logged_at": datetime.now(UTC),
                "event_kind": kind,
                "payload": json.dumps(payload),
            }
        )
        if len(self._unwritten) >= self._flush_every:
            self._flush()

    def __exit__(self, *exception: object) -> None:
        super().__exit__(*exception)
        self._flush()

    def _flush(self) -> None:
        if self._unwritten:
            arrow_table = pa.Table.from_pylist(self._unwritten)
            events_df = self._events.spark.createDataFrame(
                arrow_table, INPUT_SCHEMAS["listener_events"]
            )
            self._events.append(events_df.repartition("event_kind"))
            self._unwritten.clear()
