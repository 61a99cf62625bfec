"""Compute hourly and daily indicators and join them back to 5-minute bars. Bars are packed by day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, when

from candlemill.functions.expressions import derive, aggregate_named
from candlemill.functions.times import BARS_PER_DAY, HOUR, floor_time
from candlemill.market import indicators
from candlemill.operators import rolling
from candlemill.operators.history import Indicators, compute_indicators
from candlemill.operators.resample import PERIOD_KEYS, days_of, resample_packed
from candlemill.operators.series import Series, slab_index
from candlemill.session import checkpoint

CHANNEL_DAYS = 20


def compute_timeframe_indicators(
    bars: Series, timeframes: Sequence[str], spec: Indicators
) -> DataFrame:
    """Compute indicators per symbol, timeframe and non-empty period."""
    return compute_indicators(resample_packed(bars, timeframes), spec)


def backfill_rsi(periods: DataFrame) -> DataFrame:
    """Backfill ``rsi`` in each series' warm-up periods with its first non-null value."""
    periods = checkpoint(periods)
    non_null = periods.filter(col("rsi").isNotNull())
    first_rsi = non_null.groupBy(*PERIOD_KEYS).agg(min_by("rsi", "ts").alias("rsi"))
    backfilled = (
        periods.filter(col("rsi").isNull())
        .drop("rsi")
        .join(first_rsi, list(PERIOD_KEYS), "left")
    )
    return non_null.unionByName(backfilled)


def hourly_atr(bars: Series) -> DataFrame:
    """Compute ``atr_1h`` per ``symbol`` and ``hour``: the average true range as of the end of that hour."""
    periods = compute_timeframe_indicators(
        bars, ["1h"], Indicators.plain(atr_1h=indicators.atr())
    )
    return periods.selectExpr("symbol", "ts AS hour", "atr_1h")


def with_hourly_atr(bars: Series, lag_hours: int = 0) -> Series:
    """Add ``atr`` to each bar: the ``hourly_atr`` of its hour, lagged by ``lag_hours`` non-empty hours."""
    hourly = compute_timeframe_indicators(
        bars, ["1h"], Indicators.plain(atr=indicators.atr()).delayed(lag_hours)
    )
    by_day = hourly.groupBy("symbol", slab_index("ts", bars.width).alias("slab"))
    atr_lookup = aggregate_named(
        by_day, _by_hour="map_from_entries(collect_list(struct(hour(ts), atr)))"
    )
    slabs = bars.slabs.join(atr_lookup.hint("shuffle_hash"), bars.slab_key)
    slabs_with_atr = derive(slabs, atr="transform(ts, time -> _by_hour[hour(time)])")
    return bars.with_slabs(checkpoint(slabs_with_atr.drop("_by_hour")))


def compute_hourly_indicators(bars: Series, spec: Indicators) -> DataFrame:
    """Compute outputs per ``symbol`` and ``hour`` as ``<name>_1h``, and ``<name>_4h`` for the enclosing period."""
    hours_covered = "explode(IF(timeframe = '1h', array(ts), sequence(ts, ts + INTERVAL 3 HOURS, INTERVAL 1 HOUR)))"
    hourly = derive(
        compute_timeframe_indicators(bars, ["1h", "4h"], spec), hour=hours_covered
    )
    columns = {
        f"{name}_{timeframe}": f"max(IF(timeframe = '{timeframe}', {name}, NULL))"
        for timeframe in ("1h", "4h")
        for name in spec.outputs
    }
    return aggregate_named(hourly.groupBy("symbol", "hour"), **columns)


def join_hourly(df: DataFrame, hourly: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Left-join ``hourly`` on ``symbol`` and ``ts_col`` truncated to the hour."""
    return (
        df.withColumn("hour", floor_time(ts_col, HOUR))
        .join(hourly, ["symbol", "hour"], "left")
        .drop("hour")
    )


def daily_channel(bars: Series, length: int = CHANNEL_DAYS) -> DataFrame:
    """Return daily bars with ``upper_days``: the highest high of the previous ``length`` daily bars, null if fewer."""
    lookback = Window.partitionBy("symbol").orderBy("slab").rowsBetween(-length, -1)
    upper = when(count("high").over(lookback) == length, F.max("high").over(lookback))
    return days_of(bars).withColumn("upper_days", upper)


def with_daily_channel(bars: Series, length: int = CHANNEL_DAYS) -> DataFrame:
    """Join each day's ``upper_days`` onto the packed bars."""
    channel = daily_channel(bars, length).select(*bars.slab_key, "upper_days")
    return bars.slabs.join(channel.hint("shuffle_hash"), bars.slab_key)


def price_channels(bars: Series, length: int = CHANNEL_DAYS) -> DataFrame:
    """Compute each bar's upper channel by bar count and by completed days, and flag closes above each."""
    slabs = derive(
        with_daily_channel(bars, length),
        upper_days="array_repeat(upper_days, size(ts))",
    )
    upper_bars = rolling.lag(rolling.highest("high", length * BARS_PER_DAY))
    breakout_flags = {
        f"above_{kind}": f"coalesce(close > upper_{kind}, false)"
        for kind in ("bars", "days")
    }
    spec = Indicators.plain(
        upper_bars=upper_bars, upper_days="upper_days"
    ) | Indicators({"close": "close"}, breakout_flags)
    return compute_indicators(bars.with_slabs(slabs), spec)


def volatility_features(bars: Series) -> DataFrame:
    """Compute each bar's full-period 1h and 4h realised volatility, distance from the one-day mean and congestion."""
    hourly = compute_hourly_indicators(
        bars, indicators.realised_volatility() | Indicators.plain(atr=indicators.atr())
    )
    return join_hourly(
        compute_indicators(bars, indicators.mean_gap_and_congestion()), hourly
    ).selectExpr(
        "symbol",
        "ts",
        "asset_vol_1h",
        "asset_vol_4h",
        "try_divide(gap, atr_1h) AS gap_from_1d_ma",
        "congestion",
    )


def closed_period_features(bars: Series) -> DataFrame:
    """Return ATR, RSI, ADX and MACD histogram for each bar from the previous non-empty 1h and 4h periods.

    The current period includes later bars, so using it would introduce look-ahead bias.
    """
    spec = indicators.oscillators() | Indicators.plain(
        macd_hist=indicators.macd().stats["macd_hist"]
    )
    return join_hourly(
        bars.unpack().select("symbol", "ts"),
        compute_hourly_indicators(bars, spec.delayed(1)),
    )
