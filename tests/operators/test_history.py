"""Tests that indicator results do not depend on how a series is chunked."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from candlemill.functions.times import DAY, HOUR, MICROS
from candlemill.operators import history, rolling
from candlemill.operators.history import (
    Indicators,
    with_daily_history,
    compute_indicators,
)
from candlemill.operators.resample import daily_bars, days_of, resample_packed, resample
from candlemill.operators.series import Series
from tests.frames import assert_same_rows, collect_to_pandas
from tests.shuffles import recorded_shuffles, find_shuffles

REQUESTED_INDICATORS = Indicators(
    {"mean": rolling.mean("x", 40, 3), "earlier": rolling.lag("x", 25), "rate": "rate"},
    {"position": "row_no", "mean": "mean", "earlier": "earlier", "rate": "rate"},
    filled=frozenset({"rate"}),
)


@pytest.fixture(scope="module")
def rows():
    """Return rows skewed towards one symbol, with bursty timestamps and only two non-null rates."""
    rng = np.random.default_rng(3)
    minutes = rng.choice([5, 5, 5, 60, 9000], 900).cumsum()
    ts = pd.Timestamp("1969-06-01") + pd.to_timedelta(minutes, "min")
    pdf = pd.DataFrame(
        {
            "symbol": rng.choice(["hot"] * 8 + ["a", "b"], 900),
            "ts": ts,
            "x": rng.random(900),
        }
    )
    pdf.loc[[10, 700], ["symbol", "rate"]] = [["hot", 1.0], ["hot", 2.0]]
    return pdf.assign(x=pdf.x.where(pdf.x > 0.1))


@pytest.fixture(scope="module")
def expected(rows):
    by_symbol = rows.groupby("symbol")
    return rows[["symbol", "ts"]].assign(
        position=by_symbol.cumcount() + 1,
        mean=by_symbol.x.transform(lambda x: x.rolling(40, min_periods=3).mean()),
        earlier=by_symbol.x.shift(25),
        rate=by_symbol.rate.ffill(),
    )


def pack_series(session, rows):
    return Series.pack(
        session.createDataFrame(rows).replace(np.nan, None), ["symbol"], DAY
    )


@pytest.mark.parametrize("chunk_rows", [7, 100, 10_000])
def test_result_is_independent_of_chunk_size(cut_finely, rows, expected, chunk_rows):
    assert_same_rows(
        collect_to_pandas(
            compute_indicators(
                pack_series(cut_finely(chunk_rows), rows), REQUESTED_INDICATORS
            )
        ),
        expected,
    )


def test_asof_lookups_return_latest_row_or_nulls(cut_finely, rows, expected):
    session = cut_finely(30)
    shifted = [
        rows.assign(ts=rows.ts + pd.Timedelta(hours=hours))[::9]
        for hours in (0, 1, -30, 40_000)
    ]
    lookups = pd.concat([*shifted, rows[:2].assign(symbol="unknown")])[
        ["symbol", "ts"]
    ].sort_values("ts")
    actual = compute_indicators(
        pack_series(session, rows),
        REQUESTED_INDICATORS,
        at=session.createDataFrame(pd.concat([lookups, lookups])),
    )
    assert_same_rows(
        collect_to_pandas(actual),
        pd.merge_asof(lookups.drop_duplicates(), expected, on="ts", by="symbol"),
    )


def test_returns_only_rows_matching_filter(cut_finely, rows, expected):
    actual = compute_indicators(
        pack_series(cut_finely(30), rows),
        REQUESTED_INDICATORS,
        only=rolling.combine(lambda x: x > 0.9, "x"),
    )
    assert_same_rows(collect_to_pandas(actual), expected[rows.x > 0.9])


def test_skewed_series_is_split_across_tasks(cut_finely, rows):
    rows_in_task = rolling.combine(
        lambda x: np.full(len(x), len(x)), rolling.lag("x", 10)
    )
    actual = collect_to_pandas(
        compute_indicators(
            pack_series(cut_finely(50), rows),
            Indicators.plain(rows_in_task=rows_in_task),
        )
    )
    assert actual.rows_in_task.max() < (rows.symbol == "hot").sum() / 5


def test_packed_resampling_matches_row_resampling(sample):
    bars = sample.packed_bars()
    timeframes = ["30m", "4h"]
    expected_df = resample(bars.unpack(), timeframes).drop("volume", "n_bars")
    assert_same_rows(
        collect_to_pandas(resample_packed(bars, timeframes).unpack()),
        collect_to_pandas(expected_df),
    )
    assert_same_rows(
        collect_to_pandas(days_of(bars).drop("slab")),
        collect_to_pandas(daily_bars(bars.unpack()).drop("n_bars")),
    )


def test_daily_history_deduplicates_unaligned_lookups_by_day(spark, monkeypatch):
    daily_df = spark.range(1, 4).selectExpr(
        "'A' AS symbol", "timestamp(86400 * id) AS ts", "double(id) AS x"
    )
    lookups_df = spark.range(50_000).selectExpr(
        "'A' AS symbol", "timestamp(id * 7.3) AS ts"
    )
    original_run = history._ChunkTask.run
    max_lookup_counts = []

    def spy_run(task, slabs):
        max_lookup_counts.append(slabs.selectExpr("max(size(lookups))").first()[0])
        monkeypatch.undo()
        return original_run(task, slabs)

    monkeypatch.setattr(history._ChunkTask, "run", spy_run)
    actual = collect_to_pandas(
        with_daily_history(daily_df, Indicators.plain(x="x"), at=lookups_df)
    )
    assert max_lookup_counts == [5] and len(actual) == 50_000
    assert (actual.x.fillna(0) == (actual.ts.dt.day - 1).clip(upper=3)).all()


def test_bars_are_cleaned_and_packed_in_one_shuffle(spark, sample):
    with recorded_shuffles(spark) as shuffles:
        bars = sample.packed_bars()
    assert len(shuffles) == 1
    assert (
        bars.slabs.sparkSession is spark
        and spark.conf.get("spark.sql.adaptive.enabled") == "true"
    )
    assert_same_rows(
        collect_to_pandas(bars.unpack()), collect_to_pandas(sample.bars().drop("open"))
    )


def test_lookups_shuffle_packed_bars_once(sample):
    actual = compute_indicators(
        sample.packed_bars(), Indicators.plain(close="close"), at=sample.signals()
    )
    assert len(find_shuffles(actual, "close:array")) == 1


def test_delta_encoded_timestamps_keep_microsecond_precision_through_shuffle(
    cut_finely, rows
):
    irregular_rows = rows.assign(
        ts=rows.ts + pd.to_timedelta(np.arange(len(rows)), "us")
    )
    actual = compute_indicators(
        pack_series(cut_finely(30), irregular_rows), Indicators.plain(x="x")
    )
    assert len(find_shuffles(actual, "ts:array<bigint>")) == 1
    assert set(collect_to_pandas(actual).ts) == set(irregular_rows.ts)


def test_lookups_shuffle_resampled_bars_once(sample):
    lookups_df = sample.signals().selectExpr(
        "symbol", "ts", "explode(array('1h', '4h')) AS timeframe"
    )
    actual = compute_indicators(
        resample_packed(sample.packed_bars(), ["1h", "4h"]),
        Indicators.plain(close="close"),
        at=lookups_df,
    )
    assert len(find_shuffles(actual, "close:array")) == 1


def test_time_aligned_chunks_give_same_result_and_are_copartitioned(cut_finely):
    columns = (
        "string(id % 5) AS symbol",
        "timestamp((id div 5 - 300) * 3600) AS ts",
        "double(id) AS x",
    )
    hourly_df = (
        cut_finely(200)
        .range(5_000)
        .where("id % 7 > 0 AND id > id % 5 * 300")
        .selectExpr(*columns)
    )
    series = Series.pack(hourly_df, ["symbol"], DAY)
    indicators = Indicators.plain(a_day_ago=rolling.lag_in_time("x", 24, HOUR * MICROS))
    actual = collect_to_pandas(
        compute_indicators(series, indicators, within=1).selectExpr(
            "*", "spark_partition_id() AS task"
        )
    )
    assert_same_rows(
        actual.drop(columns="task"),
        collect_to_pandas(compute_indicators(series, indicators)),
    )
    assert actual.groupby("ts").task.nunique().max() == 1 < actual.task.nunique()
