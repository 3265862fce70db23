"""Corpus pipeline from raw documents to training sequences: clean, deduplicate documents and passages, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except
the last preserves the columns of ``docs``, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirflow.llm import jaccard_join, mixing, quality_rules, queries, substring_dedup
from weirflow.llm.columns import restore_input_row, pack_input_row
from weirflow.llm.sequence_packing import pack_pieces
from weirflow.llm.tokenizing import tokenize_into_pieces
from weirflow.workspace import working_scope, create_working_table

# Upsampling would reintroduce duplicates, so approximate the target weights by dropping 20% of the tokens instead.
MIXTURE = mixing.Mixture(queries.MIXING_TREE, corpus_share=0.8, max_epochs=1)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that fail a quality rule and drop rejected documents, including null and empty ones."""
    cleaned_df = quality_rules.clean_documents(pack_input_row(docs, "text"))
    return _restore_with_text(cleaned_df.filter("kept"), "clean_text")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Rows with no id or no words are kept."""
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents that become empty as a result."""
    deduped_df = substring_dedup.remove_repeated_spans(
        pack_input_row(docs, "doc_id", "text")
    )
    return _restore_with_text(
        deduped_df.filter("n_removed = 0 OR kept_text != ''"), "kept_text"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by target domain, language and source weights. A null language or source is its own group."""
    with_domain_df = queries.with_domain(
        pack_input_row(docs, "doc_id", "text", "lang", "source")
    )
    return restore_input_row(mixing.mix(with_domain_df, MIXTURE))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into pieces of token ``ids`` and assign each a sequence and offset. Null text counts as empty."""
    return pack_pieces(
        tokenize_into_pieces(docs, queries.VOCABULARY, queries.SEQUENCE_TOKENS),
        queries.SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality_rules", clean_lines),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_table = create_working_table(spark, name)
        with working_scope():
            docs = stage_table.replace(stage(spark, docs, sf_dir))
    return docs


def _restore_with_text(df: DataFrame, text_col: str) -> DataFrame:
    """Restore the input rows packed in ``df``, taking ``text`` from ``text_col`` and updating ``n_chars`` if present."""
    docs = restore_input_row(df.withColumn("text", F.col(text_col)), "text")
    return (
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )
