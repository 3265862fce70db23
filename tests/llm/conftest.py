"""Fixtures for the sample corpus, extended with edge-case rows."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, generate_words

_LONG_TEXT = " ".join(generate_words(0, 30_000))
# Synthetic URLs that cover parsing edge cases.
_EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "x://WWW.Example.COM/en/",
    "x://a.com",
    "x://anet/es/",
    "x://NET/fr/É?a=/#b",
]
_EDGE_CASE_URLS += [
    "x://a.com:80/",
    "x://bad-example.com/en/",
    "x://a.net?u=y://b.com/",
    "x://İ.example.com/en/\n",
]
_EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": -1 - i, "text": text}
        for i, text in enumerate([*EDGE_CASE_TEXTS, _LONG_TEXT, f"{_LONG_TEXT} end"])
    ],
    "pages": [{"page_id": -1 - i, "url": url} for i, url in enumerate(_EDGE_CASE_URLS)],
    "labels": [{"doc_id": -1, "quality": None}, {"doc_id": -99, "quality": 1}],
    "embeddings": [],
}


@pytest.fixture(scope="session")
def corpus_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory containing the corpus tables."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in _EDGE_CASE_ROWS.items():
        table = pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus(corpus_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables in ``corpus_dir`` registered as views."""
    connection = duckdb.connect()
    for name in _EDGE_CASE_ROWS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{corpus_dir}/{name}.parquet'"
        )
    return connection
