"""Gradient-boosted trees, fitted on a bounded sample and evaluated as a native column expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_BINS = 32
_L2_REGULARIZATION = 1.0
_MIN_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    """An internal tree node. Each child is another split or a leaf's log-odds contribution."""

    feature: int
    threshold: float
    at_most: Split | float
    above: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier over the numeric columns ``features``."""

    features: Sequence[str]
    trees: Sequence[Split | float]

    @classmethod
    def fit(
        cls,
        features: Sequence[str],
        values: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 40,
        max_depth: int = 4,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Minimise the logistic loss with one Newton step per tree. With no training rows, the model predicts 0.5."""
        trees: list[Split | float] = [
            math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        ]
        if len(labels):
            builder = _TreeBuilder(values, labels, trees[0], learning_rate)
            trees += [
                builder.grow(np.arange(len(labels)), max_depth) for _ in range(n_trees)
            ]
        return cls(tuple(features), tuple(trees))

    def probability(self) -> Column:
        """Return the predicted probability of label 1."""
        return 1 / (1 + F.exp(-F.expr(" + ".join(map(self._sql, self.trees)))))

    def _sql(self, node: Split | float) -> str:
        if not isinstance(node, Split):
            return f"{node!r}D"
        condition = f"{self.features[node.feature]} <= {node.threshold!r}D"
        return f"if({condition}, {self._sql(node.at_most)}, {self._sql(node.above)})"


class _TreeBuilder:
    """Grows trees on quantile bins and tracks each row's cumulative log-odds."""

    def __init__(
        self, values: np.ndarray, labels: np.ndarray, prior: float, learning_rate: float
    ) -> None:
        self._edges = np.quantile(
            values, np.arange(1, _BINS) / _BINS, axis=0, method="lower"
        ).T
        self._bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self._edges, values.T)
            ]
        )
        self._labels = labels
        self._log_odds = np.full(len(labels), prior)
        self._learning_rate = learning_rate

    def grow(self, indices: np.ndarray, max_depth: int) -> Split | float:
        predicted = 1 / (1 + np.exp(-self._log_odds[indices]))
        residual = self._labels[indices] - predicted
        hessian = predicted * (1 - predicted)
        if max_depth:
            gains = np.array(
                [self._gains(bins[indices], residual, hessian) for bins in self._bins]
            )
            feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
            if gains[feature, split_bin] > _MIN_GAIN:
                is_left = self._bins[feature, indices] <= split_bin
                children = self.grow(indices[is_left], max_depth - 1), self.grow(
                    indices[~is_left], max_depth - 1
                )
                return Split(
                    int(feature), float(self._edges[feature, split_bin]), *children
                )
        leaf_value = float(
            self._learning_rate * residual.sum() / (hessian.sum() + _L2_REGULARIZATION)
        )
        self._log_odds[indices] += leaf_value
        return leaf_value

    @staticmethod
    def _gains(
        bins: np.ndarray, residual: np.ndarray, hessian: np.ndarray
    ) -> np.ndarray:
        cum_residual, cum_hessian = (
            np.bincount(bins, weights, _BINS).cumsum()
            for weights in (residual, hessian)
        )
        left_score = cum_residual**2 / (cum_hessian + _L2_REGULARIZATION)
        right_score = (cum_residual[-1] - cum_residual) ** 2 / (
            cum_hessian[-1] - cum_hessian + _L2_REGULARIZATION
        )
        return (left_score + right_score - left_score[-1])[:-1]
