"""Tests for search and path operators on packed bars, checked against a brute-force scan."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from candlemill.functions.times import DAY
from candlemill.operators.paths import (
    scan_until_stop,
    filter_by_any_bar,
    with_path_aggregates,
)
from candlemill.operators.search import BarIndex
from candlemill.operators.series import Series
from tests.frames import assert_same_rows, collect_to_pandas
from tests.shuffles import find_shuffles


@pytest.fixture(scope="module")
def bars():
    """Return bars spaced minutes, hours or months apart."""
    rng = np.random.default_rng(5)
    minutes = rng.choice([5, 200, 90_000], 1500, p=[0.8, 0.19, 0.01]).cumsum()
    close = 100 + rng.normal(0, 1, 1500).cumsum()
    ts = pd.Timestamp("2022-01-01") + pd.to_timedelta(minutes, "min")
    prices = {"high": close + 0.5, "low": close - 0.5, "close": close}
    return pd.DataFrame(
        {
            "symbol": "a",
            "ts": ts,
            **prices,
            "volume": rng.integers(0, 9, 1500).astype(float),
        }
    )


@pytest.fixture(scope="module")
def events(bars):
    """Return events that start at or before a bar and end on a bar up to 400 bars later."""
    rng = np.random.default_rng(6)
    start_idx = np.append(rng.integers(len(bars), size=200), [0, len(bars) - 1])
    end_idx = np.minimum(
        start_idx + rng.choice([0, 3, 40, 400], len(start_idx)), len(bars) - 1
    )
    return pd.DataFrame({"event": range(len(start_idx)), "symbol": "a"}).assign(
        start=bars.ts.to_numpy()[start_idx]
        - pd.to_timedelta(rng.choice([0, 1, 5000], len(start_idx)), "min"),
        end=bars.ts.to_numpy()[end_idx],
        level=bars.low.to_numpy()[start_idx] - rng.choice([0, 2, 15], len(start_idx)),
    )


@pytest.fixture(scope="module")
def index(spark, bars):
    return BarIndex.of(Series.pack(spark.createDataFrame(bars), ["symbol"], DAY))


def compute_per_event(events, bars, compute_fn):
    paths = (
        (event, bars[bars.ts.between(event.start, event.end)])
        for event in events.itertuples()
    )
    return pd.DataFrame(
        [{"event": event.event, **compute_fn(event, path)} for event, path in paths]
    )


def test_first_bar_returns_first_match_or_falls_back_to_deadline(
    spark, bars, events, index
):
    actual = index.first_bar(
        spark.createDataFrame(events), "bar", "start", "end", "span.low <= level"
    )
    expected = compute_per_event(
        events,
        bars,
        lambda event, path: {"ts": [*path.ts[path.low <= event.level], event.end][0]},
    )
    assert_same_rows(collect_to_pandas(actual.select("event", "bar.ts")), expected)


def test_next_bar_drops_events_after_last_bar_or_with_unknown_symbol(
    spark, bars, events, index
):
    unmatched_events = pd.concat(
        [
            events.assign(symbol="b"),
            events.assign(start=bars.ts.max() + pd.Timedelta(microseconds=1)),
        ]
    )
    assert index.next_bar(
        spark.createDataFrame(unmatched_events), "bar", "start"
    ).isEmpty()


def test_path_aggregates_match_brute_force(spark, bars, events, index):
    def aggregate_path(event, path):
        sums = {
            "path_volume": path.volume.sum(),
            "path_value": (path.close * path.volume).sum(),
        }
        return {"path_high": path.high.max(), "path_low": path.low.min(), **sums}

    actual = with_path_aggregates(
        spark.createDataFrame(events), index.bars, "start", "end"
    )
    expected = compute_per_event(events, bars, aggregate_path)
    assert_same_rows(collect_to_pandas(actual.select(*expected)), expected)


def test_filter_by_any_bar_keeps_events_with_matching_bar(spark, bars, events, index):
    actual = filter_by_any_bar(
        spark.createDataFrame(events), index.bars, "start", "end", "bar.low <= level"
    )
    expected = compute_per_event(
        events, bars, lambda event, path: {"has_one": (path.low <= event.level).any()}
    )
    assert_same_rows(collect_to_pandas(actual), events[expected.has_one])


def test_scan_carries_running_totals_across_days(spark, bars, events, index):
    def find_stop_ts(event, path):
        return {"ts": [*path.ts[path.volume.cumsum() >= 300], event.end][0]}

    actual = scan_until_stop(
        spark.createDataFrame(events),
        index.bars,
        "start",
        "end",
        stops="path.volume >= 300",
    )
    assert_same_rows(
        collect_to_pandas(actual.select("event", "bar.ts")),
        compute_per_event(events, bars, find_stop_ts),
    )


def test_search_and_path_operators_do_not_shuffle_packed_bars(sample):
    bar_index = BarIndex.of(sample.packed_bars())
    signals_df = sample.signals().selectExpr(
        "signal_id", "symbol", "ts AS start", "ts + INTERVAL 2 DAYS AS end", "entry"
    )
    results = [
        bar_index.first_bar(signals_df, "hit", "start", "end", "span.low <= entry"),
        with_path_aggregates(signals_df, bar_index.bars, "start", "end"),
        filter_by_any_bar(
            signals_df, bar_index.bars, "start", "end", "bar.low <= entry"
        ),
        scan_until_stop(signals_df, bar_index.bars, "start", "end", "bar.low <= entry"),
    ]
    for result in results:
        assert not find_shuffles(result, "_bars:array") + find_shuffles(
            result, "_parts:array<struct<last_ts"
        )
        assert not find_shuffles(result, "low:array")


def test_scan_skips_later_days_once_daily_close_meets_stop_condition(spark):
    price_exprs = (f"double(id) AS {name}" for name in ("high", "low", "close"))
    hourly_df = spark.range(5 * 24).selectExpr(
        "'a' AS symbol", "timestamp(id * 3600) AS ts", *price_exprs, "1D AS volume"
    )
    event_df = spark.sql(
        "SELECT 'a' AS symbol, timestamp(0) AS start, timestamp(119 * 3600) AS end"
    )
    stop_condition = "IF(bar.close >= 48 AND hour(bar.ts) < 23, raise_error('walked on'), bar.close >= 30)"
    actual = scan_until_stop(
        event_df,
        Series.pack(hourly_df, ["symbol"], DAY),
        "start",
        "end",
        stop_condition,
    )
    assert actual.select("bar.close", "path.volume").collect() == [(30, 31)]


def test_skipping_days_that_cannot_trigger_stop_matches_full_scan(spark, events, index):
    scan_args = (spark.createDataFrame(events), index.bars, "start", "end")
    columns = ("event", "bar.ts", "path.*")
    expected = scan_until_stop(*scan_args, "path.volume >= 300")
    actual = scan_until_stop(
        *scan_args, "path.volume >= 300", is_quiet="evening.volume < 300"
    )
    assert_same_rows(
        collect_to_pandas(actual.select(*columns)),
        collect_to_pandas(expected.select(*columns)),
    )
