"""Synthetic test data and brute-force reference implementations for the corpus operators."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from types import ModuleType

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df
from weirflow.llm.tiles import into_tiles

# Synthetic texts covering empty values, unusual whitespace, non-ASCII characters and tokenizer special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "one",
    "12 + 3 = 15 #*$%&|<>",
    "\ta\x0bb\x0cc\r\nd\u00a0e\u2028f\x1cg\x00h \u0301e\u0301 ΟΔΟΣ İ 𝔘 😀 it's <|endoftext|> ",
    "same line\nsame line\n\n \nsame line\r\n",
    "la " * 40,
]


def generate_words(seed: int, count: int) -> list[str]:
    """Generate synthetic words with no repeated 5-grams."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    return create_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add dummy string columns that collide with an operator's internal columns, plus one with a dot in its name."""
    return df.withColumns(
        dict.fromkeys([*column_names, "_input_row", "odd.name"], F.lit("mine"))
    )


def capture_tile_members(
    operator: ModuleType, monkeypatch: pytest.MonkeyPatch
) -> list[DataFrame]:
    """Patch ``operator`` and return a list that captures the results of its subsequent tile assignments."""
    captured_dfs: list[DataFrame] = []

    def assign_tiles_spy(members: DataFrame) -> DataFrame:
        captured_dfs.append(into_tiles(members))
        return captured_dfs[-1]

    # The patch target must match the name under which the operator imports into_tiles.
    monkeypatch.setattr(operator, "into_tiles", assign_tiles_spy)
    return captured_dfs


def compute_expected_classes(
    ids: Iterable[int], edges: Sequence[tuple[int, int]]
) -> list[tuple[int, int, int]]:
    """Return ``(id, degree, minimum id in its connected component)`` for each node, sorted by id."""
    component_ids = {node: node for node in ids}
    while unmerged_edges := [
        edge for edge in edges if component_ids[edge[0]] != component_ids[edge[1]]
    ]:
        for left, right in unmerged_edges:
            component_ids[left] = component_ids[right] = min(
                component_ids[left], component_ids[right]
            )
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (node, degrees[node], component_ids[node]) for node in sorted(component_ids)
    ]
