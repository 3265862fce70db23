"""Whitespace tokenization and word n-gram hashing for batches of texts, backed by NumPy arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from weirflow.llm.batches import lengths_to_offsets, concat_ranges

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective uint64 hash in which each output bit depends on every input bit."""
    mixed = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> 27)) * _MIX_MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)


def hash_byte_strings(byte_strings: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each byte string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The tokens of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize ``texts`` on ASCII whitespace. A null text has no tokens."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = pc.dictionary_encode(tokens.values)
        is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
        bounds = lengths_to_offsets(is_nonempty)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_nonempty], bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def spellings(self) -> list[bytes]:
        """Return the vocabulary as UTF-8 byte strings."""
        return self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()

    def windows(
        self, ngram_size: int, pad_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all word n-grams, concatenated in text order, and the n-gram count per text.

        With ``pad_short``, a text with at least one but fewer than ``ngram_size`` tokens yields one padded n-gram.
        """
        token_counts = self.counts
        starts = self.bounds[:-1] + ngram_size * np.arange(len(token_counts))
        padded = np.zeros(len(self.codes) + ngram_size * len(token_counts), np.uint64)
        padded[concat_ranges(starts, token_counts)] = hash_byte_strings(
            self.spellings()
        )[self.codes]
        rolling_hashes = np.zeros(len(padded) - ngram_size + 1, np.uint64)
        for shift in range(ngram_size):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        ngram_counts = np.maximum(
            token_counts - ngram_size + 1,
            np.minimum(token_counts, 1) if pad_short else 0,
        )
        return mix64(rolling_hashes[concat_ranges(starts, ngram_counts)]), ngram_counts
