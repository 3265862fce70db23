"""A sharded sink on shared storage, with one directory per shard containing one Parquet file per lane."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from weirflow.operators.running import running_count, with_running_aggregates
from weirflow.plans.cdc.frames import EVENT_KEY, payload_digest
from weirflow.plans.cdc.publisher import Lane, Send, Sink, SinkBrokenError
from weirflow.sources.filesystem import SharedPath
from weirflow.sources.tables import Table

SHARD_ORDER = ["checkpoint", "batch_id", "lane", "offset"]

_RECORD_FIELDS = dict(
    slot=pa.string(),
    seq=pa.int64(),
    lsn=pa.int64(),
    partition_key=pa.string(),
    payload=pa.binary(),
)
_STORED_SCHEMA = pa.schema(_RECORD_FIELDS | dict.fromkeys(SHARD_ORDER, pa.int64()))
_BUFFER_CALLS = 20_000
_BUFFER_BYTES = 32 << 20


class FolderSink(Sink):
    """A sink that accepts all records and shards them by partition key hash. ``SHARD_ORDER`` orders each shard."""

    def __init__(self, spark: SparkSession, folder: str, shards: int = 16) -> None:
        if shards < 1:
            raise ValueError("A sink needs at least one shard.")
        self.folder = folder
        self.shards = shards
        self._uri = SharedPath(spark, folder).uri().replace("s3a://", "s3://", 1)

    def prepare(self, records: DataFrame) -> DataFrame:
        return records.withColumn(
            "shard", F.pmod(F.xxhash64("partition_key"), F.lit(self.shards))
        )

    @contextmanager
    def open(self, lane: Lane) -> Iterator[Send]:
        with ExitStack() as exit_stack:
            writer = _LaneWriter(self._uri, lane, exit_stack)
            yield writer.send
            writer.flush()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the stored records, including their ``shard`` partition column."""
        return Table(
            spark,
            self.folder,
            from_arrow_schema(_STORED_SCHEMA).add("shard", "integer"),
        ).read_or_empty()


def assign_key_positions(sink_records: DataFrame) -> DataFrame:
    """Number the records within each slot and partition key, ordered by ``SHARD_ORDER``."""
    records = sink_records.select(
        *EVENT_KEY, "partition_key", "shard", payload_digest(), *SHARD_ORDER
    )
    numbered = with_running_aggregates(
        records,
        ["slot", "partition_key"],
        SHARD_ORDER,
        {"key_position": running_count()},
    )
    return numbered.select(
        *EVENT_KEY, "partition_key", "shard", "key_position", "payload_sha256"
    )


class _LaneWriter:
    def __init__(self, uri: str, lane: Lane, exit_stack: ExitStack) -> None:
        self._storage, self._root = FileSystem.from_uri(uri)
        self._place = (*lane.batch, lane.number)
        self._open_files = exit_stack
        self._files: dict[int, pq.ParquetWriter] = {}
        self._buffer: list[pa.RecordBatch] = []
        self._buffered_bytes = 0
        self._offset = 0

    def send(self, records: pa.RecordBatch, _attempt: int) -> list[None]:
        self._buffer.append(records)
        self._buffered_bytes += sum(records["record_size"].to_pylist())
        if self._buffered_bytes >= _BUFFER_BYTES or len(self._buffer) >= _BUFFER_CALLS:
            try:
                self.flush()
            except Exception as error:
                raise SinkBrokenError(f"Could not write to {self._root}.") from error
        return [None] * len(records)

    def flush(self) -> None:
        if not self._buffer:
            return
        records = pa.concat_batches(self._buffer)
        order_cols = [
            *(np.full(len(records), value) for value in self._place),
            self._offset + np.arange(len(records)),
        ]
        table = pa.table(
            [*records.select([*_RECORD_FIELDS]).columns, *order_cols],
            schema=_STORED_SCHEMA,
        )
        shard_ids = records["shard"].to_numpy()
        for shard in np.unique(shard_ids).tolist():
            if shard not in self._files:
                self._files[shard] = self._open_files.enter_context(
                    self._shard_file(shard)
                )
            self._files[shard].write_table(table.filter(shard_ids == shard))
        self._buffer, self._buffered_bytes, self._offset = (
            [],
            0,
            self._offset + len(records),
        )

    @contextmanager
    def _shard_file(self, shard: int) -> Iterator[pq.ParquetWriter]:
        """Write to a hidden temporary file and rename it on success. A retried task overwrites its earlier file."""
        shard_dir = f"{self._root}/shard={shard}"
        self._storage.create_dir(shard_dir)
        temp_path = f"{shard_dir}/.{uuid.uuid4().hex}"
        with pq.ParquetWriter(
            temp_path, _STORED_SCHEMA, filesystem=self._storage
        ) as writer:
            yield writer
        self._storage.move(
            temp_path, "{}/{}-{:012d}-{:06d}.parquet".format(shard_dir, *self._place)
        )
