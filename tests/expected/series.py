"""Reference implementations of standard time series operations in pandas."""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd

LEAD, BENCH = "KORVUSD", "ELUVUSD"


@cache
def symbol_bars(tables) -> dict[str, pd.DataFrame]:
    """Return each symbol's deduplicated bars with complete OHLCV values, indexed by timestamp."""
    bars = (
        tables["bars"]
        .sort_values("bar_id")
        .drop_duplicates(["symbol", "ts"], keep="last")
    )
    bars = (
        bars.dropna(subset=["open", "high", "low", "close", "volume"])
        .sort_values("ts")
        .set_index("ts")
    )
    return dict(list(bars.groupby("symbol")))


def per_symbol(tables, compute, index: str = "ts") -> pd.DataFrame:
    results = {symbol: compute(bars) for symbol, bars in symbol_bars(tables).items()}
    return pd.concat(results, names=["symbol", index]).reset_index()


def resample_bars(bars: pd.DataFrame, freq: str, by_end: bool = False) -> pd.DataFrame:
    labels = bars.index.ceil(freq) if by_end else bars.index.floor(freq)
    return bars.groupby(labels).agg(
        {"high": "max", "low": "min", "close": "last", "volume": "sum"}
    )


def exponential_smooth(values: pd.Series, alpha: float) -> pd.Series:
    smoothed, level = [], np.nan
    for value in values:
        if not np.isnan(value):
            level = value if np.isnan(level) else level + alpha * (value - level)
        smoothed.append(level)
    return pd.Series(smoothed, index=values.index, dtype=float)


def true_range(bars: pd.DataFrame) -> pd.Series:
    prev_close = bars.close.shift()
    return (
        pd.concat(
            [bars.high - bars.low, bars.high - prev_close, bars.low - prev_close],
            axis=1,
        )
        .abs()
        .max(axis=1)
    )


def atr(bars: pd.DataFrame, length: int = 14) -> pd.Series:
    return exponential_smooth(true_range(bars), 1 / length)


def hourly_atr_per_bar(bars: pd.DataFrame) -> pd.Series:
    return align_to_period(atr(resample_bars(bars, "1h")), bars.index, "1h")


def align_to_period(values, timestamps: pd.DatetimeIndex, freq: str):
    return values.reindex(timestamps.floor(freq)).set_axis(timestamps)


def rolling_apply(
    values: pd.Series, window_size: int, min_periods: int, statistic
) -> pd.Series:
    """Apply a statistic to the non-null values of each trailing window, recomputing it for every row."""
    array = values.to_numpy()
    windows = (
        array[max(end - window_size, 0) : end] for end in range(1, len(array) + 1)
    )
    non_null = (window[~np.isnan(window)] for window in windows)
    return pd.Series(
        [statistic(v) if len(v) >= min_periods else np.nan for v in non_null],
        index=values.index,
        dtype=float,
    )


def rolling_std(values: pd.Series, window_size: int) -> pd.Series:
    return rolling_apply(values, window_size, window_size, lambda v: v.std(ddof=1))


def z_score(
    values: pd.Series, window_size: int, min_periods: int, epsilon: float = 1e-12
) -> pd.Series:
    def standardise_last(v):
        return (
            0.0
            if v.min() == v.max()
            else (v[-1] - v.mean()) / (v.std(ddof=1) + epsilon)
        )

    return rolling_apply(values, window_size, min_periods, standardise_last).where(
        values.notna()
    )


def mask_non_finite(values):
    return values.where(np.isfinite(values))


def as_of(series, timestamps: pd.Series):
    """Return the latest row at or before each timestamp, aligned to the index of `timestamps`."""
    return series.reindex(pd.DatetimeIndex(timestamps), method="ffill").set_axis(
        timestamps.index
    )
