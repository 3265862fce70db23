"""State persisted between micro-batches in a regular table.

Per-key stateful operators send all rows for a key to one task. Table-backed state is instead joined and
aggregated like any other DataFrame, so it can handle large state and hot keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weirflow.sources.tables import Table, create_empty_df


@dataclass(frozen=True)
class BatchStateStore:
    """State with the given DDL ``schema``, stored under ``folder``. Every micro-batch must save its state.

    Even and odd micro-batches write to different subfolders. A micro-batch that is retried after a
    failure therefore finds the previous batch's state intact, and older state does not accumulate.
    """

    folder: str
    schema: str

    def before(self, spark: SparkSession, batch_number: int) -> DataFrame:
        """Load the state saved by the micro-batch before ``batch_number``, or empty state for the first batch."""
        if batch_number == 0:
            return create_empty_df(spark, StructType.fromDDL(self.schema))
        return spark.read.schema(self.schema).parquet(self._location(batch_number - 1))

    def save(self, state_df: DataFrame, batch_number: int) -> DataFrame:
        """Save the state produced by micro-batch ``batch_number`` and read it back."""
        return Table(state_df.sparkSession, self._location(batch_number)).replace(
            state_df.to(StructType.fromDDL(self.schema))
        )

    def _location(self, batch_number: int) -> str:
        return f"{self.folder}/{'odd' if batch_number % 2 else 'even'}"
