"""Bitwise text prediction using logistic context mixing (Mahoney, 2005), vectorized over byte n-grams.

A gram is a byte plus the five preceding bytes. Six predictors count the zeros and ones seen after a context of the
last 0 to 5 bytes and the current partial byte. A mixer sums their log-odds using a weight set gated on the observation
counts of the longest contexts, and an adaptive probability map (APM) refines the sum. Both are trained online.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirflow.llm.batches import lengths_to_offsets, find_run_offsets
from weirflow.llm.words import GOLDEN_GAMMA

MAX_ORDER = 5
# A key packs a context and the next byte, prefixed with a 1 bit so that keys of different orders cannot collide.
ORDER_MARKERS = tuple(256 << 8 * order for order in range(MAX_ORDER + 1))
COUNTS_PER_KEY = 9

# This byte never occurs in UTF-8. It terminates each text and pads the context of its first bytes.
_END_OF_TEXT = b"\xff"
_NUM_ORDERS = MAX_ORDER + 1
_PRIOR_COUNT = np.float32(0.2)
_EVIDENCE_THRESHOLDS = (0.5, 2.5, 8.5, 40.5, 300.5)
_NUM_GATES = (len(_EVIDENCE_THRESHOLDS) + 1) ** 2 * 8
_NUM_KNOTS = 25
_MAX_LOG_ODDS = 12
_GRAM_BATCH_SIZE = 2048
_GRAM_SENTINEL = 1 << 8 * _NUM_ORDERS
_LEARNING_RATE = 0.03
_ADAGRAD_EPSILON = 1e-8
_BIT_POSITIONS = np.arange(8)[:, None]
_COMMON_PREFIX_BITS = np.array(
    [8 - difference.bit_length() for difference in range(257)]
)


def iter_gram_blocks(
    texts: pa.Array, block_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the grams of all texts in order, in blocks of at most ``block_size``, with each block's per-text counts.

    Each text is lowercased, whitespace-normalized and given one end-of-text marker. A text may span multiple blocks.
    """
    words = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts.fill_null("")))
    )
    normalized_texts = (
        pc.binary_join(words, pa.scalar(" ", texts.type)).cast(pa.binary()).to_pylist()
    )
    padding = _END_OF_TEXT * MAX_ORDER
    stream = padding.join([b"", *normalized_texts, padding])
    offsets = lengths_to_offsets(
        np.array([len(text) + MAX_ORDER for text in normalized_texts])
    )
    starts = offsets[:-1]
    stops = offsets[1:] - (MAX_ORDER - 1)
    is_gram = np.ones(offsets[-1], bool)
    is_gram[stops[:, None] + np.arange(MAX_ORDER - 1)] = False
    byte_windows = np.ndarray(len(is_gram), ">u8", stream, strides=(1,))
    for begin in range(0, len(is_gram), block_size):
        end = begin + block_size
        grams = byte_windows[begin:end] >> 8 * (7 - MAX_ORDER)
        yield grams[is_gram[begin:end]], stops.clip(begin, end) - starts.clip(
            begin, end
        )


def compute_context_keys(grams: np.ndarray) -> np.ndarray:
    """Return the key of each gram's last byte in its context, indexed by order and gram."""
    markers = np.array(ORDER_MARKERS, np.uint64)[:, None]
    return grams & markers - 1 | markers


def count_common_prefix_bits(keys: np.ndarray, other_keys: np.ndarray) -> np.ndarray:
    """Count the leading bits shared by the last bytes of two keys; -1 if their contexts differ."""
    return _COMMON_PREFIX_BITS[np.minimum(keys ^ other_keys, 256)]


@dataclass(frozen=True)
class Counters:
    """Bit counters for a set of contexts. The sorted ``keys`` encode each context in full, so they never collide.

    ``tallies[i, n]`` counts how often the context of key ``i`` was followed by a byte sharing exactly ``n`` leading
    bits with the key's last byte. ``is_whole`` is true if the table holds every context seen in training; otherwise
    ``others`` may hold some of the remaining contexts.
    """

    keys: np.ndarray
    tallies: np.ndarray
    is_whole: bool
    others: Counters | None = None

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray, is_whole: bool) -> Counters:
        """Build counters from sorted ``keys`` and their ``counts``. Each included context must have all its keys."""
        prefix_counts = np.empty((len(keys), COUNTS_PER_KEY), np.float32)
        cumulative_counts = lengths_to_offsets(counts)
        previous_totals = 0
        for shared_bits in reversed(range(COUNTS_PER_KEY)):
            offsets = find_run_offsets(keys >> 8 - shared_bits)
            totals = np.repeat(np.diff(cumulative_counts[offsets]), np.diff(offsets))
            prefix_counts[:, shared_bits], previous_totals = (
                totals - previous_totals,
                totals,
            )
        return cls(keys, prefix_counts, is_whole)

    def covers(self, keys: np.ndarray) -> np.ndarray:
        """Check whether each key's context is in this table (excluding ``others``) or is known to be unseen."""
        if self.is_whole or not len(self.keys):
            return np.full(keys.shape, self.is_whole)
        return count_common_prefix_bits(keys, self.keys[self._nearest(keys)]) >= 0

    def tallies_of(self, keys: np.ndarray) -> np.ndarray:
        """Look up the counts for arbitrary keys. Missing contexts have zero counts."""
        if len(self.keys):
            nearest = self._nearest(keys)
            counts = self.tallies.take(nearest, axis=0)
            nearest_keys = self.keys[nearest]
            # An unseen byte shares the counters of its longest-prefix match, up to the first differing bit.
            unseen = np.nonzero(nearest_keys != keys)
            nearest_counts = counts[unseen]
            shared_bits = count_common_prefix_bits(keys[unseen], nearest_keys[unseen])[
                :, None
            ]
            positions = np.arange(COUNTS_PER_KEY)
            diverging_counts = (nearest_counts * (positions > shared_bits)).sum(
                axis=1, keepdims=True
            )
            counts[unseen] = nearest_counts * (
                positions < shared_bits
            ) + diverging_counts * (positions == shared_bits)
        else:
            counts = np.zeros((*keys.shape, COUNTS_PER_KEY), np.float32)
        return counts + self.others.tallies_of(keys) if self.others else counts

    def _nearest(self, keys: np.ndarray) -> np.ndarray:
        after = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        before = np.maximum(after - 1, 0)
        return np.where(
            self.keys[before] ^ keys < self.keys[after] ^ keys, before, after
        )


class _BitFeatures(NamedTuple):
    """Features indexed by bit position and gram.

    Holds the bit value, the partial byte prefixed with a 1 bit, and each order's counts of matching and opposite bits.
    """

    values: np.ndarray
    prefixes: np.ndarray
    alike: np.ndarray
    unlike: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, counters: Counters) -> _BitFeatures:
        marked_bytes = (grams & 255).astype(np.intp) | 256
        counts = np.ascontiguousarray(
            counters.tallies_of(compute_context_keys(grams)).transpose(0, 2, 1)
        )
        match_counts = counts[:, 1:].copy()
        for position in reversed(range(7)):
            match_counts[:, position] += match_counts[:, position + 1]
        return cls(
            marked_bytes >> (7 - _BIT_POSITIONS) & 1,
            marked_bytes >> (8 - _BIT_POSITIONS),
            match_counts,
            counts[:, :-1],
        )


class _Prediction(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    knots: np.ndarray
    beyond_knot: np.ndarray
    refined: np.ndarray


@dataclass(frozen=True)
class Mixer:
    """Mixing ``weights`` indexed by order and gate, and APM ``corrections`` by partial byte and mixed log-odds."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def from_parameters(cls, parameters: np.ndarray | None = None) -> Mixer:
        """Build a mixer from flat ``parameters``, defaulting to uniform weights and zero corrections."""
        if parameters is None:
            parameters = np.concatenate(
                [
                    np.full(_NUM_ORDERS * _NUM_GATES, 1 / _NUM_ORDERS),
                    np.zeros(256 * _NUM_KNOTS),
                ]
            )
        weights, corrections = np.split(
            parameters.astype(np.float32), [_NUM_ORDERS * _NUM_GATES]
        )
        return cls(weights.reshape(_NUM_ORDERS, _NUM_GATES), corrections)

    def parameters(self) -> np.ndarray:
        """Return all weights and corrections as one flat array."""
        return np.concatenate([self.weights.ravel(), self.corrections])

    def code_lengths(self, grams: np.ndarray, counters: Counters) -> np.ndarray:
        """Return the code length, in bits, of each gram's last byte."""
        nats = np.empty(len(grams))
        for start in range(0, len(grams), _GRAM_BATCH_SIZE):
            features = _BitFeatures.of(
                grams[start : start + _GRAM_BATCH_SIZE], counters
            )
            error_log_odds = self._predict(features, 0).refined * (
                1 - 2 * features.values
            ).astype(np.float32)
            nats[start : start + _GRAM_BATCH_SIZE] = np.log1p(
                np.exp(error_log_odds)
            ).sum(axis=0, dtype=np.float64)
        return nats / np.log(2)

    def learn(
        self, grams: np.ndarray, sample_weights: np.ndarray, counters: Counters
    ) -> None:
        """Train for one epoch of mini-batch AdaGrad on grams that are already included in ``counters``.

        Each gram's own occurrence is excluded from the counts (leave-one-out) to avoid overfitting to long contexts.
        """
        weight_sq_grads = np.full(self.weights.shape, _ADAGRAD_EPSILON)
        correction_sq_grads = np.full(self.corrections.shape, _ADAGRAD_EPSILON)
        sample_weights = sample_weights / (sample_weights.mean() * _GRAM_BATCH_SIZE)
        for start in range(0, len(grams), _GRAM_BATCH_SIZE):
            batch = slice(start, start + _GRAM_BATCH_SIZE)
            features = _BitFeatures.of(grams[batch], counters)
            pred = self._predict(features, 1)
            error = (features.values - _sigmoid(pred.mixed)) * sample_weights[batch]
            neg_gradient = [
                np.bincount(pred.gates.ravel(), (error * x).ravel(), _NUM_GATES)
                for x in pred.inputs
            ]
            _apply_adagrad_step(self.weights, np.array(neg_gradient), weight_sq_grads)
            error = (features.values - _sigmoid(pred.refined)) * sample_weights[batch]
            knots = np.array([pred.knots, pred.knots + 1])
            knot_weights = np.array([1 - pred.beyond_knot, pred.beyond_knot])
            neg_gradient = np.bincount(
                knots.ravel(), (error * knot_weights).ravel(), len(self.corrections)
            )
            _apply_adagrad_step(self.corrections, neg_gradient, correction_sq_grads)

    def _predict(self, features: _BitFeatures, held_out_count: int) -> _Prediction:
        match_counts = features.alike - held_out_count
        signs = (2 * features.values - 1).astype(np.float32)
        inputs = (
            np.log((match_counts + _PRIOR_COUNT) / (features.unlike + _PRIOR_COUNT))
            * signs
        )
        totals = match_counts[-2:] + features.unlike[-2:]
        evidence = sum(
            (totals > threshold).view(np.uint8) for threshold in _EVIDENCE_THRESHOLDS
        ).astype(np.intp)
        gates = (
            evidence[0] * (len(_EVIDENCE_THRESHOLDS) + 1) + evidence[1]
        ) * 8 + _BIT_POSITIONS
        mixed = np.clip(
            (self.weights.take(gates, axis=1) * inputs).sum(axis=0),
            -_MAX_LOG_ODDS,
            _MAX_LOG_ODDS - 1e-3,
        )
        floored = np.floor(mixed)
        knots = features.prefixes * _NUM_KNOTS + floored.astype(np.intp) + _MAX_LOG_ODDS
        fraction = mixed - floored
        refined = (
            mixed
            + self.corrections.take(knots) * (1 - fraction)
            + self.corrections.take(knots + 1) * fraction
        )
        return _Prediction(inputs, gates, mixed, knots, fraction, refined)


class CodeLengthCache:
    """Direct-mapped cache of a frozen model's code lengths. Grams recur often, so each slot keeps its latest gram."""

    def __init__(self, mixer: Mixer, counters: Counters, slot_bits: int = 21) -> None:
        self._mixer = mixer
        self._counters = counters
        self._slot_bits = slot_bits
        self._entries = np.empty(
            1 << slot_bits, [("gram", np.uint64), ("bits", np.float64)]
        )
        self._entries["gram"] = _GRAM_SENTINEL

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each gram's last byte; NaN unless the counters cover all its contexts."""
        entries = self._entries.take(self._slots(grams))
        miss_indices = np.flatnonzero(entries["gram"] != grams)
        new_grams, inverse_indices = np.unique(grams[miss_indices], return_inverse=True)
        # A shorter context is at least as frequent as a longer one, so it is covered if the longest is.
        is_covered = self._counters.covers(compute_context_keys(new_grams)[-1])
        bits = np.full(len(new_grams), np.nan)
        bits[is_covered] = self._mixer.code_lengths(
            new_grams[is_covered], self._counters
        )
        new_entries = np.rec.fromarrays([new_grams, bits], self._entries.dtype)
        self._entries.put(self._slots(new_grams), new_entries)
        entries["bits"][miss_indices] = new_entries["bits"][inverse_indices]
        return entries["bits"]

    def _slots(self, grams: np.ndarray) -> np.ndarray:
        return (grams * GOLDEN_GAMMA >> 64 - self._slot_bits).view(np.intp)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _apply_adagrad_step(
    parameters: np.ndarray, neg_gradient: np.ndarray, sum_sq_grads: np.ndarray
) -> None:
    sum_sq_grads += neg_gradient**2
    parameters += _LEARNING_RATE * neg_gradient / np.sqrt(sum_sq_grads)
