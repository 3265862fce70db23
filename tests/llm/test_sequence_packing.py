"""Tests for tokenization and sequence packing, using round trips and lower bounds on the sequence count."""

import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, create_docs_df, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows, fetch_sql_rows
from weirflow.llm import queries
from weirflow.llm.packing_plan import pack_best_fit, plan_layouts
from weirflow.llm.sequence_packing import assemble_sequences, pack_pieces
from weirflow.llm.tokenizing import ID_TYPE, Vocabulary, tokenize_into_pieces


def test_pieces_match_reference_tokenizer_and_packing_is_near_optimal(
    spark, corpus_dir, corpus
):
    tokenizer = Tokenizer.from_str(queries.VOCABULARY.definition())
    expected = []
    for doc_id, text in fetch_sql_rows(
        corpus, "SELECT doc_id, coalesce(text, '') FROM documents"
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], ID_TYPE
        )
        pieces = np.split(ids, range(4096, len(ids), 4096))
        expected += [
            (doc_id, i, 4096 * i, len(piece), zlib.crc32(piece))
            for i, piece in enumerate(pieces)
        ]

    actual = collect_sorted_rows(queries.packed_documents(spark, corpus_dir))

    assert [row[:5] for row in actual] == expected
    sequence_lengths = defaultdict(int)
    for *_, length, _, sequence_id, offset in sorted(actual, key=lambda row: row[-1]):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 4096
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths.values()) / 4096) + 1


def test_word_level_encoding_matches_full_text_encoding(spark):
    rng = random.Random(0)
    fragments = [
        *map(chr, range(256)),
        *"  .,'İΣẞ\u0301\u2028\u3000",
        "'S",
        "'re",
        "Word",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    docs = create_docs_df(
        spark,
        enumerate(
            "".join(rng.choices(fragments + fragments[256:] * 20, k=40))
            for _ in range(3000)
        ),
    )

    expected_df = tokenize_into_pieces(
        docs, replace(queries.VOCABULARY, is_word_level=False), 4096
    )

    assert collect_sorted_rows(
        tokenize_into_pieces(docs, queries.VOCABULARY, 4096)
    ) == collect_sorted_rows(expected_df)


def test_sequences_decode_to_original_texts(spark):
    vocabulary = Vocabulary("byte_bpe_50k.json", end_id=50256)
    tokenizer = Tokenizer.from_str(vocabulary.definition())
    pieces_df = tokenize_into_pieces(
        create_docs_df(spark, [(None, text) for text in EDGE_CASE_TEXTS]),
        vocabulary,
        64,
    )

    packed_df = pack_pieces(with_conflicting_columns(pieces_df, "draw", "offset"), 64)

    decoded_texts = []
    for ids, offsets in collect_sorted_rows(
        assemble_sequences(packed_df).select("ids", "offsets")
    ):
        pieces = np.split(np.frombuffer(ids, ID_TYPE), offsets[1:])
        decoded_texts += [
            tokenizer.decode(piece[:-1].tolist(), skip_special_tokens=False)
            for piece in pieces
        ]
    assert sorted(decoded_texts) == sorted(text or "" for text in EDGE_CASE_TEXTS)
    assert collect_sorted_rows(packed_df.select("draw").distinct()) == [("mine",)]


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(
        tokenize_into_pieces(create_docs_df(spark, []), queries.VOCABULARY, 8), 8
    ).isEmpty()
    for length in (None, 9):
        with pytest.raises(ValueError, match="from 1 to 8"):
            pack_pieces(
                create_df(
                    spark, "doc_id bigint, piece int, length bigint", [(1, 0, length)]
                ),
                8,
            )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**10), max_size=25),
    st.integers(1, 12),
)
def test_plan_has_one_slot_per_item_and_respects_capacity(histogram, groups):
    layouts = plan_layouts(histogram, 60, 0.2, groups)

    slot_counts = Counter()
    for layout in layouts:
        assert 0 < layout.used <= 60 and layout.copies > 0
        for length, count in layout.slots:
            slot_counts[length] += count * layout.copies
    assert slot_counts == histogram


def test_planner_finds_optimum_that_best_fit_misses():
    histogram = {510: 6000, 270: 6000, 260: 6000, 230: 12_000}

    planned = plan_layouts(histogram, 1000, 0.2, groups=5)
    greedy = pack_best_fit([], histogram, 1000)

    assert [
        sum(layout.copies for layout in layouts) for layouts in (planned, greedy)
    ] == [9000, 11_000]
