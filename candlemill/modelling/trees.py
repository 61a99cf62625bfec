"""Parse fitted boosted trees into plain data to compute model explanations that spark.ml does not provide.

Matrices in this module have shape ``(n_features, n_examples)``, with one row per feature vector index.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassificationModel

# spark.ml exposes tree nodes to Python only as a debug string, in depth-first order.
TREE_PATTERN = re.compile(r"Tree \d+ \(weight (\S+)\):")
NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class Leaf(NamedTuple):
    """A leaf's log-odds contribution and the ``(lower, upper]`` bounds of each feature on its decision path."""

    value: float
    bounds: dict[int, tuple[float, float]]

    def admits(self, examples: np.ndarray) -> list[np.ndarray]:
        """Return one boolean mask per bounded feature, marking the examples within its bounds."""
        return [
            (examples[idx] > lower) & (examples[idx] <= upper)
            for idx, (lower, upper) in self.bounds.items()
        ]


def extract_leaves(model: GBTClassificationModel | None) -> list[Leaf]:
    """Return the leaves of all trees, or an empty list for a constant classifier."""
    text = "" if model is None else model.toDebugString
    nodes = iter(NODE_PATTERN.findall(text))
    # Double the weight because spark.ml predicts half the log-odds.
    return [
        leaf
        for weight in TREE_PATTERN.findall(text)
        for leaf in _traverse_tree(nodes, 2 * float(weight), {})
    ]


def _traverse_tree(
    nodes: Iterator[tuple[str, ...]],
    weight: float,
    bounds: dict[int, tuple[float, float]],
) -> Iterator[Leaf]:
    feature_idx, threshold, prediction = next(nodes)
    if prediction:
        yield Leaf(weight * float(prediction), bounds)
        return
    lower, upper = bounds.get(int(feature_idx), (-math.inf, math.inf))
    yield from _traverse_tree(
        nodes,
        weight,
        bounds | {int(feature_idx): (lower, min(upper, float(threshold)))},
    )
    yield from _traverse_tree(
        nodes,
        weight,
        bounds | {int(feature_idx): (max(lower, float(threshold)), upper)},
    )


def predict_log_odds(leaves: Sequence[Leaf], examples: np.ndarray) -> np.ndarray:
    """Predict each example's log-odds from the given leaves."""
    total = np.zeros(examples.shape[1])
    for leaf in leaves:
        total += leaf.value * np.logical_and.reduce(leaf.admits(examples))
    return total


def count_within_bounds(leaves: Sequence[Leaf], examples: np.ndarray) -> np.ndarray:
    """Count the examples within each feature's bounds, flattened in leaf order."""
    return np.array(
        [mask.sum() for leaf in leaves for mask in leaf.admits(examples)], np.int64
    )


def shapley_values(
    leaves: Sequence[Leaf], examples: np.ndarray, background: Sequence[float]
) -> np.ndarray:
    """Compute exact Shapley values in log-odds, drawing absent features from a background population.

    ``background`` holds that population's ``count_within_bounds`` as fractions. A leaf is a product game of its
    features, so its Shapley values are integrals of a low-degree polynomial (Owen 1972), which Gauss-Legendre
    quadrature evaluates exactly with a few points.
    """
    contributions = np.zeros(examples.shape)
    background_iter = iter(background)
    for leaf in leaves:
        masks = leaf.admits(examples)
        probs = [next(background_iter) for _ in masks]
        deltas = [mask - prob for mask, prob in zip(masks, probs, strict=True)]
        for point, weight in zip(
            *np.polynomial.legendre.leggauss(len(masks) // 2 + 1), strict=True
        ):
            factors = [
                prob + (point + 1) / 2 * delta
                for prob, delta in zip(probs, deltas, strict=True)
            ]
            for i, idx in enumerate(leaf.bounds):
                contributions[idx] += (
                    leaf.value
                    * weight
                    / 2
                    * deltas[i]
                    * math.prod(factors[:i] + factors[i + 1 :])
                )
    return contributions
