"""Data pipelines, one package per domain.

In each package, the topic modules transform DataFrames or start streaming queries. ``queries`` applies
them to a data directory, as functions of ``(spark, data_dir)``, and ``sql`` provides independent reference
implementations in DuckDB SQL, which the tests compare against. A query that writes a table takes its
location as ``target``; if omitted, the table is temporary and lasts for the lifetime of the application.
"""

from datetime import UTC, datetime

# Fixed timestamp that the built-in queries write instead of the wall-clock time, so that reruns are reproducible.
AS_OF = datetime(2024, 2, 1, tzinfo=UTC)

# Cutoff that the built-in queries use to split historical data (already stored, or used for training) from new data.
CUTOFF = datetime(2024, 1, 22, tzinfo=UTC)
