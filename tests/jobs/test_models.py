"""Tests for training, explaining, saving and deploying models."""

from __future__ import annotations

from itertools import permutations, product

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit
from candlemill.modelling.training_set import build_training_set
from candlemill.modelling.trees import (
    Leaf,
    count_within_bounds,
    predict_log_odds,
    shapley_values,
)
from candlemill.sources.columns import MissingColumnsError
from candlemill.streaming.signals import score_arrivals
from tests.frames import rows_of
from tests.jobs.outputs import document

INTERACTION_FEATURES = ("rs_pct", "adx_1h")


def test_training_set_validates_columns_and_can_ignore_lot_prefixes(sample):
    with pytest.raises(MissingColumnsError, match="atr_1h"):
        build_training_set(sample.trades(), sample.signals().drop("atr_1h"))
    prefixed_trades = sample.trades().withColumn(
        "symbol", concat(lit("1000"), "symbol")
    )
    assert build_training_set(prefixed_trades, sample.signals()).isEmpty()
    assert (
        build_training_set(prefixed_trades, sample.signals(), ignore_lots=True).count()
        > 2000
    )


def test_shapley_values_equal_mean_contribution_over_all_feature_orderings():
    leaves = [
        Leaf(2.0, {0: (0.3, 1), 1: (0, 0.6), 2: (0.2, 0.9)}),
        Leaf(-1.0, {1: (0.5, 1)}),
        Leaf(3.0, {0: (5, 6)}),
    ]
    examples = np.random.default_rng(8).random((3, 6))

    def mean_log_odds(example, coalition):
        feature_values = [
            [example[feature]] if feature in coalition else examples[feature]
            for feature in range(3)
        ]
        return predict_log_odds(
            leaves, np.array(list(product(*feature_values))).T
        ).mean()

    expected = np.zeros(examples.shape)
    for (column, example), order, position in product(
        enumerate(examples.T), permutations(range(3)), range(3)
    ):
        contribution = mean_log_odds(example, order[: position + 1]) - mean_log_odds(
            example, order[:position]
        )
        expected[order[position], column] += contribution / 6
    background = count_within_bounds(leaves, examples) / 6
    np.testing.assert_allclose(
        shapley_values(leaves, examples, background), expected, atol=1e-12
    )
