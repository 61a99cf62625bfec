"""Daily and 4-hour market regimes per symbol."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lag,
    last,
    lit,
    log,
    map_from_arrays,
    try_divide,
    try_element_at,
    when,
)

from candlemill.functions.times import TIMEFRAMES, floor_time
from candlemill.market.indicators import atr
from candlemill.operators import rolling
from candlemill.operators.history import Indicators, with_daily_history
from candlemill.operators.resample import roll_up
from candlemill.operators.switching import fit_switching

DAILY_ATR_LENGTH = 20
FAST_DAYS, SLOW_DAYS = 20, 50
# Exceeds the timestamp range, so a window of this many days covers the full history.
ALL_DAYS = 10_000 * 366
DIRECTION_SMOOTHING = 0.2
STATE_PARAMETERS = ("mean", "sd", "stay")
REGIME_CODES = {
    "BEAR_HIGH_VOL": 0,
    "BEAR_LOW_VOL": 1,
    "BULL_HIGH_VOL": 2,
    "BULL_LOW_VOL": 3,
}


def volatility_and_trend(
    median_days: int = ALL_DAYS, need: int = 50, delay: int = 1
) -> Indicators:
    """Define ``vol_level`` (relative ATR over its median) and ``trend_slope`` (change in the moving average spread).

    With the default ``delay`` a row holds the previous day's values, so there is no look-ahead.
    """
    relative_range = rolling.combine(np.divide, atr(DAILY_ATR_LENGTH), "close")
    ma_spread = rolling.combine(
        np.subtract, rolling.mean("close", FAST_DAYS), rolling.mean("close", SLOW_DAYS)
    )
    stats = {
        "relative_range": relative_range,
        "usual_range": rolling.median(relative_range, median_days, need),
        "gap_change": rolling.change(ma_spread),
    }
    outputs = {
        "vol_level": "try_divide(relative_range, usual_range + 1e-12)",
        "trend_slope": "gap_change",
    }
    return Indicators(stats, outputs).delayed(delay)


def compute_daily_indicators(daily_bars: DataFrame, spec: Indicators) -> DataFrame:
    """Compute indicators per ``symbol`` and ``bar_day``."""
    return with_daily_history(
        daily_bars, Indicators.derived(bar_day="to_date(ts)") | spec
    ).drop("ts")


def trend_regime(
    daily_bars: DataFrame,
    length: int = 200,
    width_atr: float = 2.0,
    hindsight: bool = True,
) -> DataFrame:
    """Label days ``BULL`` or ``BEAR`` by the last close outside an ATR channel around the triangular moving average.

    With ``hindsight``, days before the first breakout are backfilled with its direction. Also returns ``close``,
    ``tma`` and ``atr``.
    """
    triangular_mean = rolling.mean(rolling.mean("close", length), length)
    channel = Indicators.plain(
        close="close", tma=triangular_mean, atr=atr(DAILY_ATR_LENGTH)
    )
    close = col("close")
    centre = col("tma")
    width = width_atr * col("atr")
    breakout = when(close > centre + width, "BULL").when(close < centre - width, "BEAR")
    symbol_window = Window.partitionBy("symbol").orderBy("bar_day")
    latest = last(breakout, True).over(
        symbol_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    first = F.first(breakout, True).over(
        symbol_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return compute_daily_indicators(daily_bars, channel).withColumn(
        "trend_regime", coalesce(latest, first) if hindsight else latest
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    symbol_window = Window.partitionBy("symbol")
    return try_divide(
        F.sum(weight * value).over(symbol_window), F.sum(weight).over(symbol_window)
    )


def _alias_state_parameters(
    condition: str, state_name: str, other_name: str
) -> list[str]:
    """Alias fitted parameters by state: state 0 is ``state_name`` if ``condition`` holds, otherwise ``other_name``."""
    return [
        f"IF({condition}, {parameter}_{index}, {parameter}_{1 - index}) AS {parameter}_{state}"
        for index, state in enumerate((state_name, other_name))
        for parameter in STATE_PARAMETERS
    ]


def close_ratio(order_col: str) -> Column:
    """Return the ratio of each close to the symbol's previous close."""
    return try_divide(
        "close", lag("close").over(Window.partitionBy("symbol").orderBy(order_col))
    )


def direction_regime(
    bars: DataFrame, timeframe: str = "4h", alpha: float = DIRECTION_SMOOTHING
) -> DataFrame:
    """Compute a switching model's filtered and smoothed up-state probabilities for each period with a log return.

    Probabilities use only returns up to the current row; the parameters, repeated on each row, are fitted on the
    full history.
    """
    periods = roll_up(bars, floor_time("ts", TIMEFRAMES[timeframe]))
    fitted = fit_switching(
        periods.select("symbol", "ts", log(close_ratio("ts")).alias("ret")).dropna(),
        "ts",
        alpha,
    )

    mean_0, mean_1 = (
        _weighted_mean(col("ret"), p)
        for p in (col("filtered_0"), 1 - col("filtered_0"))
    )
    prob_up = "IF(first_is_up, averaged_0, 1 - averaged_0)"
    return fitted.withColumn("first_is_up", mean_0 >= mean_1).selectExpr(
        "symbol",
        "ts",
        "ret",
        "IF(first_is_up, filtered_0, 1 - filtered_0) AS p_filtered",
        f"{prob_up} AS prob_up",
        f"int({prob_up} > 0.5) AS state_up",
        *_alias_state_parameters("first_is_up", "up", "down"),
    )


def volatility_regime(daily_bars: DataFrame, hindsight: bool = True) -> DataFrame:
    """Fit a switching model and add ``ret``, the low-volatility probability ``vol_prob_low`` and the parameters.

    With ``hindsight`` the probability is smoothed (uses all of the symbol's returns); otherwise it is filtered (uses
    returns up to the current row).
    """
    returns = daily_bars.withColumn("ret", close_ratio("bar_day") - 1)
    ret = col("ret")
    p = col("smoothed_0" if hindsight else "filtered_0")
    variance_0, variance_1 = (
        _weighted_mean(ret * ret, w) - _weighted_mean(ret, w) ** 2 for w in (p, 1 - p)
    )
    return (
        fit_switching(returns, "bar_day")
        .withColumn("first_is_calm", variance_0 <= variance_1)
        .withColumn("vol_prob_low", when(col("first_is_calm"), p).otherwise(1 - p))
        .selectExpr(
            *returns.columns,
            "vol_prob_low",
            *_alias_state_parameters("first_is_calm", "calm", "wild"),
        )
    )


def with_regime_labels(df: DataFrame) -> DataFrame:
    """Add ``vol_regime``, ``regime`` and ``regime_code`` from ``trend_regime`` and ``vol_prob_low``."""
    prob_low = col("vol_prob_low")
    vol_regime = (
        when(prob_low.isNull(), "UNKNOWN")
        .when(prob_low > 0.5, "LOW_VOL")
        .otherwise("HIGH_VOL")
    )
    codes = map_from_arrays(lit(list(REGIME_CODES)), lit(list(REGIME_CODES.values())))
    return (
        df.withColumn("vol_regime", vol_regime)
        .withColumn(
            "regime", concat_ws("_", coalesce("trend_regime", lit("NA")), "vol_regime")
        )
        .withColumn("regime_code", try_element_at(codes, "regime"))
    )


def combined_regime(daily_bars: DataFrame, hindsight: bool = True) -> DataFrame:
    """Combine the daily trend and volatility regimes into a label and a code."""
    fitted = volatility_regime(
        trend_regime(daily_bars, hindsight=hindsight).drop("tma", "atr"), hindsight
    )
    return with_regime_labels(
        fitted.select("symbol", "bar_day", "trend_regime", "ret", "vol_prob_low")
    )
