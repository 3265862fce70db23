"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirflow.functions.evaluation import with_columns_evaluated_once
from weirflow.llm import (
    jaccard_join,
    language_id,
    lm_scoring,
    mixing,
    quality_classifier,
    quality_rules,
    sequence_packing,
    substring_dedup,
    url_filter,
    vector_dedup,
)
from weirflow.llm.columns import words_of
from weirflow.llm.mixing import Level, Mixture
from weirflow.llm.tokenizing import Vocabulary, tokenize_into_pieces
from weirflow.llm.url_filter import ALLOW, BLOCK, UrlRule
from weirflow.sources.tables import repartition_small_scan

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
# Words that mark a host as advertising, gambling, adult content or spam.
BLOCKED_HOST_TERMS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "tracker",
    "xxx",
)

# The curated sources by domain. Every other source counts as web text.
CURATED_SOURCES = {
    "books": ("src10", "src11", "src12", "src13", "src14"),
    "academic": ("src15", "src16", "src17", "src18", "src19"),
}
MIXING_TREE = (
    Level("domain", {"web": 0.5, "books": 0.3, "academic": 0.2}),
    Level("lang", {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}, default_weight=0.05),
    Level("source"),
)

VOCABULARY = Vocabulary("word_bpe_49k.json", end_id=1, is_word_level=True)
SEQUENCE_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning small scans so that even a single file uses all cores."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold``, assigned deterministically by its id's CRC32. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def with_domain(docs: DataFrame) -> DataFrame:
    """Add the ``domain`` that each document's source belongs to."""
    pairs = (
        (F.lit(source), F.lit(domain))
        for domain, sources in CURATED_SOURCES.items()
        for source in sources
    )
    curated_domain = F.try_element_at(
        F.create_map(*chain.from_iterable(pairs)), F.col("source")
    )
    return docs.withColumn("domain", F.coalesce(curated_domain, F.lit("web")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 3/4 of the corpus. Low-margin predictions are ``rejected``."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions_df = language_id.identify_languages(
        docs, language_id.learn_dictionaries(docs.filter(~held_out))
    )
    predicted_language = F.col("best_language").alias("lang_pred")
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        predicted_language,
        "score",
        "margin",
        "rejected",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts per rule and ``kept`` flag."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return quality_rules.clean_documents(docs).drop("text", "clean_text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. If no URL rule matches, fall back to a tree model trained to detect unwanted hosts."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labelled_df = url_filter.label_by_host_terms(pages, BLOCKED_HOST_TERMS)
    return url_filter.classify_urls(
        pages, URL_RULES, url_filter.train_url_model(labelled_df)
    ).drop("url")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture at the target weights, with one row per sampled document and epoch (at most two)."""
    docs = with_domain(read_documents(spark, data_dir))
    mixed_df = mixing.mix(docs, Mixture(MIXING_TREE, corpus_share=1.0, max_epochs=2))
    return mixed_df.select(
        "doc_id",
        "domain",
        "lang",
        "source",
        "epoch",
        "shuffle_key",
        "n_tokens",
        "budget_tokens",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality, training on the labels of 2/3 of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = quality_classifier.train_quality_model(
        docs, labels, quality_classifier.learn_word_vectors(docs)
    )
    scored_df = quality_classifier.score_quality(docs, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links (same label, cosine similarity >= 0.98) and connected component."""
    return vector_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans found in earlier documents, and return word counts and a SHA-256 of the remaining words."""
    deduplicated_df = substring_dedup.remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return with_columns_evaluated_once(
        deduplicated_df, kept_words=words_of(F.col("kept_text"))
    ).select(
        "doc_id",
        (F.size("kept_words") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept_words", " "), 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity class and link count, at a Jaccard threshold of 0.8 on five-word shingles."""
    classes_df = jaccard_join.assign_similarity_classes(read_documents(spark, data_dir))
    return classes_df.select("doc_id", "class_id", "n_links", "kept")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few 4,096-token sequences as possible and return each piece's position and checksum."""
    pieces = tokenize_into_pieces(
        read_documents(spark, data_dir), VOCABULARY, SEQUENCE_TOKENS
    )
    return sequence_packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-mixing and unigram models trained on 6/7 of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    model = lm_scoring.train_language_model(docs.filter(~held_out))
    return lm_scoring.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.baseline.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )
