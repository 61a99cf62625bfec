"""Detect long entries: high-volume bars that close above a retested level on the day after a daily breakout."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_divide, unix_micros

from candlemill.functions.times import BARS_PER_DAY
from candlemill.market.indicators import VOLUME_SPAN
from candlemill.market.strength import join_strength
from candlemill.market.timeframes import (
    CHANNEL_DAYS,
    daily_channel,
    hourly_atr,
    join_hourly,
)
from candlemill.operators import rolling
from candlemill.operators.history import Indicators, compute_indicators
from candlemill.operators.paths import filter_by_any_bar
from candlemill.operators.resample import days_of
from candlemill.operators.series import Series
from candlemill.trading.filters import ScanFilters


@dataclass(frozen=True)
class LongEntry:
    """Configuration for the long entry detector.

    Volume must reach ``volume_multiple`` times its ``volume_quantile`` over the last ``volume_bars``, e.g. 2x the
    median (the default) or 1x the 0.95 quantile. At least one of the last ``retest_bars`` bars must have traded
    within ``retest_band`` of the breakout level.
    """

    channel_days: int = CHANNEL_DAYS
    volume_multiple: float = 2.0
    volume_quantile: float = 0.5
    volume_bars: int = VOLUME_SPAN
    retest_bars: int = BARS_PER_DAY
    retest_band: float = 0.003
    min_atr_share: float = 0.0001

    @property
    def tag(self) -> str:
        """A unique, human-readable identifier for this configuration."""
        volume = (
            f"volume{self.volume_multiple}xq{self.volume_quantile}of{self.volume_bars}"
        )
        retest = f"retest{self.retest_bars}x{self.retest_band}"
        return f"channel{self.channel_days}_{volume}_{retest}_atr{self.min_atr_share}"


def _breakout_levels(bars: Series, channel_days: int) -> DataFrame:
    """Return the ``break_level`` for the calendar ``day`` after each close above the channel."""
    breakouts = daily_channel(bars, channel_days).filter("close > upper_days")
    return breakouts.selectExpr(
        "symbol", "bar_day + 1 AS day", "upper_days AS break_level"
    )


def _find_volume_spikes(bars: Series, config: LongEntry) -> DataFrame:
    """Return the high-volume bars, with the start of each retest window as ``retest_from``."""
    baseline_volume = rolling.quantile(
        "volume", config.volume_quantile, config.volume_bars, config.volume_bars // 10
    )
    is_spike = rolling.combine(
        lambda volume, baseline: (baseline > 0)
        & (volume >= config.volume_multiple * baseline),
        "volume",
        baseline_volume,
    )
    indicators = Indicators(
        {"close": "close", "first_micros": rolling.lowest("ts", config.retest_bars, 1)},
        {
            "entry": "close",
            "day": "to_date(ts)",
            "retest_from": "timestamp_micros(bigint(first_micros))",
        },
    )
    return compute_indicators(bars, indicators, only=is_spike)


def find_candidates(bars: Series, config: LongEntry = LongEntry()) -> DataFrame:
    """Return the bars that meet the entry conditions, each with its close as ``entry`` and its full hour's ``atr``."""
    levels = _breakout_levels(bars, config.channel_days)
    above_level_df = (
        _find_volume_spikes(bars, config)
        .join(levels, ["symbol", "day"])
        .filter("entry > break_level")
    )
    band = config.retest_band
    touches_level = f"bar.low <= break_level * {1 + band}D AND bar.high >= break_level * {1 - band}D"
    retested_df = filter_by_any_bar(
        above_level_df, bars, "retest_from", "ts", touches_level
    )
    return (
        join_hourly(retested_df, hourly_atr(bars))
        .filter(try_divide("atr_1h", "entry") >= config.min_atr_share)
        .selectExpr("symbol", "ts", "entry", "atr_1h AS atr", "break_level")
    )


def signals(
    bars: Series,
    strength: DataFrame,
    config: LongEntry = LongEntry(),
    filters: ScanFilters = ScanFilters(),
) -> DataFrame:
    """Generate long signals: filter candidates by liquidity and relative strength, then throttle by ``busy_minutes``.

    Candidates with no matching strength row are dropped. ``signal_id`` is unique per symbol.
    """
    ranked_df = join_strength(
        find_candidates(bars, config),
        strength,
        days_of(bars),
        filters.strength_lag_days,
    )
    is_eligible = (col("usd_vol_med_24h") >= filters.min_usd_volume) & (
        col("rs_pct") >= filters.min_rs_pct
    )
    return filters.thin(ranked_df.filter(is_eligible), ["symbol"]).select(
        lit(config.tag).alias("entry_tag"),
        unix_micros("ts").alias("signal_id"),
        "symbol",
        "ts",
        lit("long").alias("side"),
        lit("retest").alias("pullback_type"),
        lit("close_above_break").alias("entry_rule"),
        lit(config.channel_days).alias("break_len"),
        "entry",
        "atr",
        "break_level",
        "rs_pct",
    )
