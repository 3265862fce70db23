"""Tests for line-level quality filtering. The boilerplate and noise samples are synthetic."""

from tests.llm.support import create_docs_df, with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    fetch_sql_rows,
)
from weirflow.llm import queries, sql
from weirflow.llm.__main__ import main
from weirflow.llm.quality_rules import clean_documents

BODY = "The river rose through the night, and by morning it had reached the steps of the old mill.\n\nNobody was hurt."


def test_metrics_match_sql_and_verdicts_match_labels(
    spark, corpus_dir, corpus, tmp_path
):
    main(["rule-verdicts", f"--data-dir={corpus_dir}", f"--output={tmp_path}/verdicts"])

    verdicts_df = spark.read.parquet(f"{tmp_path}/verdicts")
    assert_matches_sql(
        verdicts_df.select(verdicts_df.columns[:7]), corpus, sql.TEXT_MEASURES
    )
    assert verdicts_df.filter("kept AND base_failed").isEmpty()
    verdict_by_id = dict(
        collect_sorted_rows(
            verdicts_df.filter("NOT base_failed").select("doc_id", "kept")
        )
    )
    correct = [
        verdict_by_id[doc_id] == label
        for doc_id, label in fetch_sql_rows(
            corpus, "SELECT doc_id, quality FROM labels"
        )
        if doc_id in verdict_by_id
    ]
    assert sum(correct) / len(correct) > 0.99


def test_rules_remove_matching_lines_and_reject_documents_over_removal_threshold(spark):
    texts = [
        BODY,
        f"Home | News | About us\n{BODY}\nRead more…",
        f"{BODY}\nphoto credit\nWIN!!! $$$ now, while it lasts!!!",
        f"What a long night.\n{BODY}\nWhat a long night.\nAll Rights Reserved.\nNobody was hurt.",
        BODY + "".join(f"\nsection{i} > page > top{i}" for i in range(6)),
    ]

    cleaned_df = clean_documents(create_docs_df(spark, enumerate(texts)))

    count_cols = ("n_navigation_lines", "n_punctuation_lines", "n_boilerplate_lines")
    assert [
        row[1:]
        for row in collect_sorted_rows(
            cleaned_df.select("doc_id", *count_cols, "kept", "clean_text")
        )
    ] == [
        (0, 0, 0, True, BODY),
        (2, 0, 0, True, BODY),
        (0, 2, 0, True, BODY),
        (0, 0, 2, True, f"What a long night.\n{BODY}\nNobody was hurt."),
        (6, 0, 0, False, BODY),
    ]


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    docs = with_conflicting_columns(
        create_docs_df(spark, [(None, None), (1, ""), (2, BODY), (2, BODY)]),
        "words",
        "kept",
    )

    cleaned_df = clean_documents(docs).select(
        "doc_id", "kept", "lost_share", "clean_text", "words", "`odd.name`"
    )

    extra_values = ("mine", "mine")
    assert collect_sorted_rows(cleaned_df) == [
        (None, False, 0, None, *extra_values),
        (1, False, 0, "", *extra_values),
        *[(2, True, 0, BODY, *extra_values)] * 2,
    ]
    assert clean_documents(create_docs_df(spark, [])).isEmpty()


def test_cleaning_plan_has_no_shuffle_or_python_udf(spark, corpus_dir):
    plan = get_physical_plan(
        clean_documents(queries.read_table(spark, corpus_dir, "documents"))
    )

    assert not [node for node in ("Exchange", "Python", "Arrow") if node in plan]
