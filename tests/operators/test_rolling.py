"""Tests for rolling statistics against reference implementations, using generated series with nulls."""

from __future__ import annotations

import gc
import weakref

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.operators import rolling
from tests.expected import series

NUMBERS = st.lists(
    st.one_of(st.just(np.nan), st.integers(-500, 500).map(lambda n: n / 8)),
    min_size=1,
    max_size=60,
)
REFERENCE_FUNCTIONS = {
    rolling.mean: np.mean,
    rolling.total: np.sum,
    rolling.highest: np.max,
    rolling.lowest: np.min,
    rolling.median: np.median,
    rolling.deviation: lambda values: np.std(values, ddof=1),
}


def evaluate_stat(stat, numbers):
    return rolling.make_evaluator(lambda name: np.asarray(numbers, float))(stat)


@pytest.mark.parametrize("statistic", REFERENCE_FUNCTIONS)
@settings(deadline=None, max_examples=60, database=None)
@given(numbers=NUMBERS, span=st.integers(2, 12))
def test_statistic_matches_reference_for_any_window_size(statistic, numbers, span):
    expected = series.rolling_apply(
        pd.Series(numbers), span, 2, REFERENCE_FUNCTIONS[statistic]
    )
    np.testing.assert_allclose(
        evaluate_stat(statistic("x", span, 2), numbers), expected, atol=1e-9
    )


@settings(deadline=None, max_examples=60, database=None)
@given(numbers=NUMBERS)
def test_ewma_starts_at_first_value_and_skips_nulls(numbers):
    expected = series.exponential_smooth(pd.Series(numbers), 0.2)
    np.testing.assert_allclose(
        evaluate_stat(rolling.ewma("x", 0.2), numbers), expected, atol=1e-9
    )


def test_z_score_is_unaffected_by_outlier_outside_window():
    scores = evaluate_stat(
        rolling.z_score("x", 10, 10), [0.1] * 13 + [1e15] + [0.1] * 30
    )
    assert (scores[23:] == 0).all()


def test_ewma_is_unaffected_by_rows_beyond_lookback():
    stat = rolling.ewma("x", 0.5)
    numbers = np.random.default_rng(1).lognormal(0, 5, 3 * rolling.lookback_of(stat))
    assert (
        evaluate_stat(stat, numbers)[-1]
        == evaluate_stat(stat, numbers[-rolling.lookback_of(stat) - 1 :])[-1]
    )


def test_lag_in_time_returns_nan_across_gaps():
    columns = {"ts": np.array([0, 10, 30, 40]), "x": np.array([1.0, 2.0, 3.0, 4.0])}
    np.testing.assert_equal(
        rolling.make_evaluator(columns.get)(rolling.lag_in_time("x", 1, 10)),
        [np.nan, 1, np.nan, 3],
    )


def test_approx_median_stays_within_error_bounds_across_level_shifts():
    rng = np.random.default_rng(2)
    numbers = pd.Series(
        np.concatenate(
            [rng.lognormal(0, 1, 3000), np.zeros(5000), rng.lognormal(9, 1, 9000)]
        )
    )
    window = numbers.rolling(8640, min_periods=864)
    approx_medians = pd.Series(
        evaluate_stat(rolling.approx_median("x", 8640, 864), numbers)
    )
    assert approx_medians.between(
        0.98 * window.quantile(0.49), 1.02 * window.quantile(0.51)
    )[863:].all()
    assert approx_medians[:863].isna().all()


def test_chunk_arrays_are_freed_without_garbage_collection():
    lagged = rolling.lag("x")
    gc.disable()
    try:
        evaluator = rolling.make_evaluator(lambda name: np.arange(100.0))
        array_refs = [
            weakref.ref(evaluator(source))
            for source in (rolling.mean(lagged, 5), lagged, "x")
        ]
        assert all(ref() is not None for ref in array_refs)
        del evaluator
        assert all(ref() is None for ref in array_refs)
    finally:
        gc.enable()
