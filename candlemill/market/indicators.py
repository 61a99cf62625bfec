"""Price and volume indicators, computed per symbol over time-ordered rows. Gaps in time are ignored."""

from __future__ import annotations

import numpy as np

from candlemill.functions.times import BARS_PER_DAY
from candlemill.operators import rolling
from candlemill.operators.history import Indicators
from candlemill.operators.rolling import Source, Stat

WILDER_LENGTH = 14
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
VOLUME_SPAN = 30 * BARS_PER_DAY
VOLATILITY_PERIODS = 20


def true_range_values(
    high: np.ndarray, low: np.ndarray, previous_close: np.ndarray
) -> np.ndarray:
    """Compute the true range: the high-low range, extended to include the previous close if available."""
    return np.fmax(
        np.abs(high - low),
        np.fmax(np.abs(high - previous_close), np.abs(low - previous_close)),
    )


TRUE_RANGE = rolling.combine(true_range_values, "high", "low", rolling.lag("close"))


def atr(length: int = WILDER_LENGTH) -> Stat:
    """Define Wilder's average true range."""
    return rolling.ewma(TRUE_RANGE, 1 / length)


def ema(source: Source, span: int, warm_up: bool = False) -> Stat:
    """Define an exponential moving average. With ``warm_up``, it is null until ``span`` values are available."""
    return rolling.ewma(source, 2 / (span + 1), span if warm_up else 1)


def averages_and_range(
    fast: int = 9, slow: int = 21, atr_length: int = WILDER_LENGTH
) -> Indicators:
    """Define true range, ATR with and without warm-up, and fast and slow EMAs of the close."""
    ranges = Indicators.plain(true_range=TRUE_RANGE, atr=atr(atr_length))
    atr_warm = Indicators.derived(atr_warm=f"IF(row_no >= {atr_length}, atr, NULL)")
    return (
        ranges
        | atr_warm
        | Indicators.plain(
            **{f"ema_{span}": ema("close", span) for span in (fast, slow)}
        )
    )


def rsi(length: int = WILDER_LENGTH) -> Indicators:
    """Define the relative strength index, null until the close first falls. See ``timeframes.backfill_rsi``."""
    close_change = rolling.change("close")
    stats = {
        "mean_rise": rolling.ewma(
            rolling.combine(lambda x: np.maximum(x, 0), close_change), 1 / length
        ),
        "mean_fall": rolling.ewma(
            rolling.combine(lambda x: np.maximum(-x, 0), close_change), 1 / length
        ),
    }
    return Indicators(
        stats,
        {"rsi": "IF(mean_fall > 0, 100 * mean_rise / (mean_rise + mean_fall), NULL)"},
    )


def is_first_rsi(indicators: Indicators) -> Stat:
    """Flag the row where the ``rsi`` of ``indicators`` becomes non-null."""
    avg_loss = indicators.stats["mean_fall"]
    return rolling.combine(
        lambda current, previous: (current > 0) & ~(previous > 0),
        avg_loss,
        rolling.lag(avg_loss),
    )


def _directional_movement(move: np.ndarray, other: np.ndarray) -> np.ndarray:
    return move * ((move > other) & (move > 0))


def _directional_index(plus: np.ndarray, minus: np.ndarray) -> np.ndarray:
    return np.where(
        (plus > 0) & (minus > 0), 100 * np.abs(plus - minus) / (plus + minus), np.nan
    )


def adx(length: int = WILDER_LENGTH) -> Indicators:
    """Define the average directional index, null until both positive and negative directional movement occur."""
    up_move = rolling.change("high")
    down_move = rolling.combine(np.negative, rolling.change("low"))
    plus_dm = rolling.ewma(
        rolling.combine(_directional_movement, up_move, down_move), 1 / length
    )
    minus_dm = rolling.ewma(
        rolling.combine(_directional_movement, down_move, up_move), 1 / length
    )
    return Indicators.plain(
        adx=rolling.ewma(
            rolling.combine(_directional_index, plus_dm, minus_dm), 1 / length
        )
    )


def oscillators() -> Indicators:
    """Combine the ``atr``, ``rsi`` and ``adx`` indicators."""
    return Indicators.plain(atr=atr()) | rsi() | adx()


def macd(slope_periods: int = 3, warm_up: bool = True) -> Indicators:
    """Define the MACD line, signal and histogram, and the histogram's change over ``slope_periods``."""
    line = rolling.combine(
        np.subtract, ema("close", MACD_FAST, warm_up), ema("close", MACD_SLOW, warm_up)
    )
    signal = ema(line, MACD_SIGNAL, warm_up)
    histogram = rolling.combine(np.subtract, line, signal)
    slope = rolling.change(histogram, slope_periods)
    return Indicators.plain(
        macd_line=line, macd_signal=signal, macd_hist=histogram, macd_slope=slope
    )


def realised_volatility(periods: int = VOLATILITY_PERIODS) -> Indicators:
    """Define ``asset_vol``: the rolling standard deviation of log returns, scaled by ``sqrt(periods)``."""
    stats = {
        "return_deviation": rolling.deviation(rolling.log_return("close"), periods)
    }
    return Indicators(stats, {"asset_vol": f"sqrt({periods}) * return_deviation"})


def mean_gap_and_congestion() -> Indicators:
    """Define ``gap`` (close minus its one-day mean) and ``congestion`` (three-day standard deviation of returns)."""
    return Indicators.plain(
        gap=rolling.combine(np.subtract, "close", rolling.mean("close", BARS_PER_DAY)),
        congestion=rolling.deviation(rolling.simple_return("close"), 3 * BARS_PER_DAY),
    )


def volume_multiple(span: int = VOLUME_SPAN) -> Indicators:
    """Define the exact rolling median volume and the volume-to-median ratio. Both need at least ``span // 10`` rows."""
    median = Indicators.plain(median_volume=rolling.median("volume", span, span // 10))
    return median | Indicators(
        {"volume": "volume"}, {"vol_mult": "try_divide(volume, median_volume)"}
    )


def volume_spikes(
    span: int = VOLUME_SPAN, multiple: float = 2.0, quantile: float = 0.95
) -> Indicators:
    """Extend ``volume_multiple`` with two spike flags, which need at least ``span // 4`` rows."""
    threshold_col = f"q{round(100 * quantile)}_volume"
    upper_quantile = Indicators.plain(
        **{threshold_col: rolling.quantile("volume", quantile, span, span // 4)}
    )
    flags = Indicators.derived(
        spike_multiple=f"row_no >= {span // 4} AND volume >= {multiple}D * median_volume",
        spike_quantile=f"row_no >= {span // 4} AND volume >= {threshold_col}",
    )
    return volume_multiple(span) | upper_quantile | flags


def sketched_volume_multiple(span: int = VOLUME_SPAN) -> Indicators:
    """Approximate ``volume_multiple`` to within 1.5% in value and 1% in rank, and add the window's row count."""
    history = Indicators.derived(
        volume="volume", n_history=f"int(least(row_no, {span}))"
    )
    sketch = Indicators.plain(
        median_volume=rolling.approx_median("volume", span, span // 10)
    )
    return history | volume_multiple(span) | sketch
