"""Compression-based language identification: a text compresses best with the dictionary of its own language."""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.llm.batches import iter_text_chunks

UNDETERMINED = "und"

_PREDICTION_TYPE = pa.struct(
    [
        ("best_language", pa.string()),
        ("score", pa.float64()),
        ("margin", pa.float64()),
        ("rejected", pa.bool_()),
    ]
)
_IGNORED_BYTES = (string.punctuation + string.digits).encode()
# Compressed sizes are noisy, so each byte saved is weighted well below its nominal eight bits of evidence.
_LOG_ODDS_PER_BYTE = 0.5


def learn_dictionaries(
    labelled_docs: DataFrame,
    excerpts: int = 512,
    excerpt_chars: int = 400,
    max_languages: int = 500,
) -> dict[str, bytes]:
    """Build a raw-content zstd dictionary for each ``lang`` from at most ``excerpts`` samples of its texts.

    Texts are hashed into ``excerpts`` buckets and the one with the smallest hash in each is sampled. This removes
    duplicates and reduces a dominant language before the shuffle. Rows with no language or no letters are ignored.
    Raises ``ValueError`` if there are more than ``max_languages`` languages, which bounds the broadcast size.
    """
    text_hash = F.xxhash64("text")
    excerpt_start = (
        F.pmod(
            F.shiftright(text_hash, 24),
            F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1)),
        )
        + 1
    )
    excerpt = F.col("text").substr(excerpt_start.cast("int"), F.lit(excerpt_chars))
    sampled_excerpts = (
        labelled_docs.select("lang", "text")
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .groupBy("lang", F.pmod(text_hash, F.lit(excerpts)).alias("slot"))
        .agg(F.min_by(excerpt, text_hash).alias("excerpt"))
    )
    excerpts_by_language = defaultdict(list)
    for language, _, text in sorted(
        sampled_excerpts.take(max_languages * excerpts + 1)
    ):
        excerpts_by_language[language].append(_normalize_text(text))
    if len(excerpts_by_language) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages.")
    return {
        language: b" ".join(texts) for language, texts in excerpts_by_language.items()
    }


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    level: int = 5,
) -> DataFrame:
    """Predict the language of every row by compressing its full ``text`` with each dictionary.

    ``best_language`` has the smallest compressed size, with ties broken by name, and ``score`` is its confidence,
    from 0 to 1. ``margin`` is the relative size reduction over the second-best language. Below ``min_margin``
    the prediction is ``rejected`` and ``language`` is ``und``. If the text is null or has no letters, or if there
    are no dictionaries, ``best_language`` is also ``und``, with score 0. Only ``doc_id`` is passed through.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))

    def classify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = {
            language: _build_compressor(content, level)
            for language, content in broadcast_dicts.value.items()
        }
        for chunk in iter_text_chunks(batches):
            predictions = [
                _predict_language(text, compressors, min_margin)
                for text in chunk["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "verdict": pa.array(predictions, _PREDICTION_TYPE),
                }
            )

    classified_docs = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        classify,
        "doc_id bigint, verdict struct<best_language string, score double, margin double, rejected boolean>",
    )
    language = F.when(F.col("rejected"), UNDETERMINED).otherwise(F.col("best_language"))
    return classified_docs.select("doc_id", "verdict.*").withColumn(
        "language", language
    )


def _normalize_text(text: str) -> bytes:
    return text.lower().encode().translate(None, _IGNORED_BYTES)


def _build_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=level)
    return zstandard.ZstdCompressor(
        level=level, dict_data=dictionary, write_content_size=False, write_dict_id=False
    )


def _predict_language(
    text: str | None,
    compressors: Mapping[str, zstandard.ZstdCompressor],
    min_margin: float,
) -> tuple[str, float, float, bool]:
    if not compressors or not any(map(str.isalpha, text or "")):
        return UNDETERMINED, 0.0, 0.0, True
    content = _normalize_text(text)
    ranking = sorted(
        (len(compressor.compress(content)), language)
        for language, compressor in compressors.items()
    )
    min_size, language = ranking[0]
    margin = 1.0 - min_size / ranking[1][0] if len(ranking) > 1 else 1.0
    score = 1.0 / sum(
        math.exp(_LOG_ODDS_PER_BYTE * (min_size - size)) for size, _ in ranking
    )
    return language, score, margin, margin < min_margin
