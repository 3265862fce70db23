"""Tests for compression-based language identification."""

import zlib

import pytest

from tests.llm.support import create_docs_df, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows, fetch_sql_rows
from weirflow.llm import queries
from weirflow.llm.language_id import identify_languages, learn_dictionaries

ENGLISH = "the weather is lovely and the children are playing in the garden"
GERMAN = "das wetter ist herrlich und die kinder spielen draußen im garten"


def test_identifies_language_of_held_out_documents(spark, corpus_dir, corpus):
    languages = dict(fetch_sql_rows(corpus, "SELECT doc_id, lang FROM documents"))

    actual = collect_sorted_rows(queries.document_languages(spark, corpus_dir))

    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in languages
    ]
    assert all(0 <= row[3] <= 1 for row in actual)
    correct = [
        predicted == languages[doc_id]
        for doc_id, held_out, predicted, *_ in actual
        if held_out and languages[doc_id]
    ]
    assert sum(correct) / len(correct) > 0.97


def test_language_is_undetermined_for_low_margin_or_non_alphabetic_text(spark):
    texts = [
        (1, ENGLISH.upper()),
        (2, GERMAN * 5000),
        (3, "語"),
        (4, None),
        (5, ""),
        (None, "12 + ½"),
        (None, "12 + ½"),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, texts), "verdict", "language")

    result_df = identify_languages(
        docs, {"en": ENGLISH.encode(), "de": GERMAN.encode()}
    )

    assert collect_sorted_rows(
        result_df.select("doc_id", "best_language", "language")
    ) == [
        *[(None, "und", "und")] * 2,
        (1, "en", "en"),
        (2, "de", "de"),
        (3, "de", "und"),
        (4, "und", "und"),
        (5, "und", "und"),
    ]


def test_dictionaries_are_bounded_and_ignore_duplicate_and_invalid_rows(spark):
    rows = [("en", f"{ENGLISH} {i}") for i in range(50)] + [("de", GERMAN)] * 9
    labelled_df = create_df(
        spark,
        "lang string, text string",
        [*rows, (None, GERMAN), ("fr", None), ("es", "42")],
    )

    dictionaries = learn_dictionaries(labelled_df, excerpts=4, excerpt_chars=100)

    assert dictionaries.keys() == {"de", "en"}
    assert dictionaries["de"] == GERMAN.encode()
    assert dictionaries["en"].count(b"lovely") == 4
    with pytest.raises(ValueError, match="more than 1 languages"):
        learn_dictionaries(labelled_df, max_languages=1)


def test_language_is_undetermined_without_training_data(spark):
    empty_dictionaries = learn_dictionaries(
        create_df(spark, "lang string, text string", [])
    )

    assert collect_sorted_rows(
        identify_languages(
            create_docs_df(spark, [(1, ENGLISH)]), empty_dictionaries
        ).select("language")
    ) == [("und",)]
    assert identify_languages(create_docs_df(spark, []), empty_dictionaries).isEmpty()
