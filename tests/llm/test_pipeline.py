"""Tests for the corpus pipeline stages, using synthetic documents with one injected defect each."""

import corpus_pipeline
from tests.llm.support import generate_words, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from weirflow.workspace import materialize

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_handles_its_defect_and_preserves_other_data(spark):
    valid_texts = {
        doc_id: " ".join(generate_words(doc_id, 100)) + "." for doc_id in range(40)
    }
    defective_texts = {
        100: None,
        101: "### $$$ %%% " * 20,
        102: f"Home | News | About\n{valid_texts[0]}",
        103: valid_texts[1].replace(".", " again."),
        104: " ".join([*generate_words(104, 60), *generate_words(2, 55)]),
        105: " ".join(generate_words(3, 60)),
    }
    texts_with_duplicate = [
        *valid_texts.items(),
        *defective_texts.items(),
        (4, valid_texts[4]),
    ]
    rows = [
        (doc_id, text, None, None, text and len(text))
        for doc_id, text in texts_with_duplicate
    ]
    docs = with_conflicting_columns(
        create_df(spark, SCHEMA, rows), "kept", "domain", "spans", "n_words", "epoch"
    )
    input_columns, stage_outputs = docs.columns, []

    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, "unused"))
        assert docs.columns == input_columns
        actual = collect_sorted_rows(docs)
        assert all(row[4] == len(row[1]) and set(row[5:]) == {"mine"} for row in actual)
        stage_outputs.append([row[:2] for row in actual])
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, "unused")

    cleaned, doc_deduped, passage_deduped, mixed = stage_outputs
    assert dict(cleaned) == valid_texts | {102: valid_texts[0]} | {
        doc_id: defective_texts[doc_id] for doc_id in (103, 104, 105)
    }
    assert doc_deduped == [
        *valid_texts.items(),
        (104, defective_texts[104]),
        (105, defective_texts[105]),
    ]
    assert passage_deduped == [
        *valid_texts.items(),
        (104, " ".join(generate_words(104, 60)) + " "),
    ]
    assert set(mixed) < set(passage_deduped) and len(mixed) in (32, 33)
    assert collect_sorted_rows(packed_df.select("doc_id")) == [row[:1] for row in mixed]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    create_df(spark, SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")

    packed_df = corpus_pipeline.run(spark, str(tmp_path))

    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
    ]
    assert packed_df.isEmpty()
