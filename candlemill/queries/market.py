"""Queries for technical indicators, market tables and signal features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.market import (
    benchmarks,
    indicators,
    panel,
    positioning,
    regimes,
    timeframes,
)
from candlemill.market.benchmarks import Benchmarks
from candlemill.market.entry_quality import entry_quality_features
from candlemill.operators.history import compute_indicators
from candlemill.operators.resample import daily_bars, fill_grid, resample
from candlemill.plans import market_tables
from candlemill.queries.dataset import Dataset
from candlemill.sources.bars import FEATURE_INPUTS, HLC, POSITIONING, packed_bars


def resample_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample bars to 15-minute, hourly, 4-hour and daily timeframes."""
    return resample(Dataset(spark, data_dir).bars(), ["15m", "1h", "4h", "1d"])


def bar_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each symbol to a complete 5-minute grid, forward-filling missing bars."""
    return fill_grid(
        Dataset(spark, data_dir).packed_bars(["close", "volume", "funding_rate"])
    )


def bar_ema_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true range, ATR and close-price EMAs for each bar."""
    return compute_indicators(
        Dataset(spark, data_dir).packed_bars(HLC), indicators.averages_and_range()
    )


def atr_rsi_adx_timeframes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ATR, RSI and ADX on the 15-minute, hourly and 4-hour timeframes."""
    bars = Dataset(spark, data_dir).packed_bars(HLC)
    return timeframes.backfill_rsi(
        timeframes.compute_timeframe_indicators(
            bars, ["15m", "1h", "4h"], indicators.oscillators()
        )
    )


def macd_timeframes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD on hourly and 4-hour closes."""
    return timeframes.compute_timeframe_indicators(
        Dataset(spark, data_dir).packed_bars(HLC), ["1h", "4h"], indicators.macd()
    )


def closed_period_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and 4-hour indicators for each bar, using only closed periods to avoid look-ahead bias."""
    return timeframes.closed_period_features(Dataset(spark, data_dir).packed_bars(HLC))


def price_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's upper breakout channel over bar-count and completed-day windows."""
    return timeframes.price_channels(Dataset(spark, data_dir).packed_bars())


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bar's volume with the exact 30-day median and 95th percentile."""
    return compute_indicators(
        Dataset(spark, data_dir).packed_bars(["volume"]), indicators.volume_spikes()
    )


def volume_multiple_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's volume as a multiple of the approximate 30-day median."""
    return compute_indicators(
        Dataset(spark, data_dir).packed_bars(["volume"]),
        indicators.sketched_volume_multiple(),
    )


def open_interest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open-interest changes, z-score, leverage proxy and price divergence for each bar."""
    bars = Dataset(spark, data_dir).packed_bars(["close", "volume", "open_interest"])
    return compute_indicators(bars, positioning.open_interest())


def funding_crowding_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funding statistics and position-crowding features for each bar."""
    return compute_indicators(
        Dataset(spark, data_dir).packed_bars(POSITIONING),
        positioning.funding_and_crowding(),
    )


def volatility_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realised volatility, distance from the one-day mean and congestion for each bar."""
    return timeframes.volatility_features(Dataset(spark, data_dir).packed_bars(HLC))


def entry_quality_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days since the last breakout, the last hour's range, one-day return and three-day volatility per bar."""
    return entry_quality_features(Dataset(spark, data_dir).packed_bars())


def relative_strength_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative-strength percentile and liquidity per symbol and day."""
    return market_tables.build_strength(
        spark, *Dataset(spark, data_dir).job_paths("bars")
    )


def market_sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market-wide sentiment panel."""
    return market_tables.build_sentiment(
        spark, *Dataset(spark, data_dir).job_paths("bars")
    )


def daily_vol_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volatility level and trend slope per symbol and day, using only completed days."""
    return regimes.compute_daily_indicators(
        daily_bars(Dataset(spark, data_dir).bars()), regimes.volatility_and_trend()
    )


def daily_trend_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the trend regime as bull or bear per symbol and day."""
    return regimes.trend_regime(daily_bars(Dataset(spark, data_dir).bars())).drop(
        "close"
    )


def markov_regime_4h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Markov switching model's up-state probability per symbol and 4-hour period."""
    return regimes.direction_regime(Dataset(spark, data_dir).bars())


def daily_combined_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the trend and volatility states into one regime code per symbol and day."""
    return market_tables.build_regimes(
        spark, *Dataset(spark, data_dir).job_paths("bars")
    )


def benchmark_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both benchmarks' volatility, trend, funding and open interest as of each signal's timestamp."""
    data = Dataset(spark, data_dir)
    signals = data.signals().select("signal_id", "ts")
    bars = Benchmarks().rows_of(data.lake())
    return signals.join(
        benchmarks.market_context(signals, packed_bars(bars, FEATURE_INPUTS)),
        "ts",
        "left",
    ).drop("ts")


def benchmark_macd_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark's MACD for each signal, using only closed periods."""
    data = Dataset(spark, data_dir)
    signals = data.signals().select("signal_id", "ts")
    return signals.join(
        benchmarks.macd_context(signals, data.bars()), "ts", "left"
    ).drop("ts")


def signal_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each signal's full feature set from bars."""
    data = Dataset(spark, data_dir)
    signals = data.signals().select("signal_id", "symbol", "ts", "break_level")
    signal_features = panel.with_features(signals, data.packed_bars(FEATURE_INPUTS))
    return signal_features.drop("symbol", "ts", "break_level", "prior_1d_ret")


def signal_regime_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark's regimes for each signal, using closed periods and models frozen at a cutoff date."""
    return market_tables.attach_regimes(
        spark, *Dataset(spark, data_dir).job_paths("signals", "bars")
    )
