"""Tokenize documents and split the token ids into pieces that each fit a training sequence."""

from __future__ import annotations

import os
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weirflow.llm.batches import build_list_array, iter_text_chunks
from weirflow.llm.words import TokenizedTexts

ID_TYPE = np.dtype("<u4")

_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_MAX_CACHED_PARTS = 500_000
_PIECE_TYPE = pa.struct(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
    ]
)


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` file in ``folder`` (default ``$TOKENIZER_DIR``) and its end-of-document token id.

    Set ``is_word_level`` if the tokenizer lowercases, drops whitespace and splits letters from punctuation. Tokens
    are then independent of neighbouring words, so each distinct word is encoded only once. This produces the same
    ids many times faster.
    """

    file_name: str
    end_id: int
    is_word_level: bool = False
    folder: str | None = None

    def definition(self) -> str:
        """Return the contents of the tokenizer file."""
        return Path(
            self.folder or os.environ["TOKENIZER_DIR"], self.file_name
        ).read_text(encoding="utf-8")


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, max_tokens: int
) -> DataFrame:
    """Tokenize each document, append the end token, and split the ids into pieces of at most ``max_tokens``.

    Each output row has ``doc_id``, the ``piece`` index, the token offset ``start``, the ``length``, and the ``ids``
    packed as little-endian unsigned 32-bit integers. A null or empty text yields only the end token. Every input
    row is treated as a document, including duplicates and rows with a null id. Other columns are ignored.
    """
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(
        vocabulary.definition()
    )
    end_token_bytes = np.array([vocabulary.end_id], ID_TYPE).tobytes()
    max_piece_bytes = max_tokens * ID_TYPE.itemsize

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in iter_text_chunks(batches):
            encoder = encoder or _Encoder(
                Tokenizer.from_str(broadcast_definition.value)
            )
            encode = encoder.word_by_word if vocabulary.is_word_level else encoder.whole
            pieces = []
            for doc_id, ids in zip(chunk["doc_id"].to_pylist(), encode(chunk["text"])):
                ids += end_token_bytes
                for piece_index, offset in enumerate(
                    range(0, len(ids), max_piece_bytes)
                ):
                    piece_ids = ids[offset : offset + max_piece_bytes]
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            piece_index * max_tokens,
                            len(piece_ids) // ID_TYPE.itemsize,
                            piece_ids,
                        )
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(pieces, _PIECE_TYPE))

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


class _Encoder:
    """Encodes texts as packed token ids, with a bounded cache of encoded word parts."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._parts = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def whole(self, texts: pa.Array) -> list[bytes]:
        return [
            np.array(self._encode(text or ""), ID_TYPE).tobytes()
            for text in texts.to_pylist()
        ]

    def word_by_word(self, texts: pa.Array) -> list[bytes]:
        """Encode texts word by word using the cache.

        A word made of letters followed by punctuation is looked up as those two parts. Others are looked up whole.
        """
        words = TokenizedTexts.of(texts)
        stripped = pc.ascii_rtrim(words.vocabulary, string.punctuation)
        is_alpha = _is_letters(stripped)
        prefixes = pc.if_else(is_alpha, pc.ascii_lower(stripped), words.vocabulary)
        suffixes = pc.if_else(is_alpha, pc.utf8_ltrim(words.vocabulary, _LETTERS), "")
        encoded_parts = self._looked_up(
            pa.concat_arrays([prefixes, suffixes]).cast(pa.string())
        )
        encoded_words = pc.binary_join_element_wise(
            encoded_parts[: len(prefixes)], encoded_parts[len(prefixes) :], b""
        )
        return pc.binary_join(
            build_list_array(encoded_words.take(words.codes), words.bounds), b""
        ).to_pylist()

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _looked_up(self, parts: pa.Array) -> pa.Array:
        num_cached = min(len(self._parts), _MAX_CACHED_PARTS)
        dict_encoded = pc.dictionary_encode(
            pa.concat_arrays([self._parts[:num_cached], parts])
        )
        self._parts = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids[:num_cached], self._encoded(self._parts[num_cached:])]
        )
        return self._ids.take(dict_encoded.indices[num_cached:])

    def _encoded(self, parts: pa.Array) -> pa.Array:
        """Encode word parts. Alphabetic parts need no splitting, so they are passed directly to the tokenizer model."""
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._model_spelling
        ids, offsets = [], [0]
        for part, is_alpha in zip(
            parts.to_numpy(False), _is_letters(parts).to_numpy(False).tolist()
        ):
            ids += (
                [token.id for token in tokenize(part.translate(translation_table))]
                if is_alpha
                else self._encode(part)
            )
            offsets.append(len(ids) * ID_TYPE.itemsize)
        buffers = [
            None,
            pa.py_buffer(np.array(offsets, np.int32)),
            pa.py_buffer(np.array(ids, ID_TYPE)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(parts), buffers)

    @cached_property
    def _model_spelling(self) -> dict[int, str]:
        """Translation table mapping each letter to its normalized, pre-tokenized form."""
        normalize = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return {
            ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in _LETTERS
        }


def _is_letters(parts: pa.Array) -> pa.Array:
    return pc.equal(pc.utf8_ltrim(parts, _LETTERS), "")
