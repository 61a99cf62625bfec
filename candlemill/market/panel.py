"""Signal feature panel: indicators, positioning, benchmark context and market sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from candlemill.functions.expressions import aggregate_named
from candlemill.functions.times import on_grid
from candlemill.market import indicators, positioning
from candlemill.market.benchmarks import Benchmarks, macd_context, market_context
from candlemill.market.entry_quality import ONE_DAY_RETURN
from candlemill.market.sentiment import sentiment_index
from candlemill.market.timeframes import backfill_rsi
from candlemill.operators.dedupe import require_unique
from candlemill.operators.history import Indicators, compute_indicators
from candlemill.operators.resample import resample_packed
from candlemill.operators.series import Series
from candlemill.session import checkpoint, run_concurrently

MACD_PARTS = ("macd_line", "macd_signal", "macd_hist", "macd_slope")
PERIOD_FEATURES = {
    "15m": ("rsi",),
    "1h": ("atr", "rsi", "adx", "asset_vol", *MACD_PARTS),
    "4h": ("rsi", "asset_vol", *MACD_PARTS),
}
POSITIONING_FEATURES = positioning.open_interest() | positioning.funding_and_crowding()


def _bar_features(signal_keys: DataFrame, bars: Series) -> DataFrame:
    spec = (
        indicators.volume_multiple()
        | indicators.mean_gap_and_congestion()
        | POSITIONING_FEATURES
    )
    spec |= Indicators.plain(bar_ts="ts", close="close", prior_1d_ret=ONE_DAY_RETURN)
    return compute_indicators(bars, spec, at=signal_keys).filter("bar_ts = ts")


def _period_features(signal_keys: DataFrame, bars: Series) -> DataFrame:
    spec = (
        indicators.oscillators() | indicators.macd() | indicators.realised_volatility()
    )
    lookups = signal_keys.withColumn("timeframe", explode(lit(list(PERIOD_FEATURES))))
    periods = compute_indicators(
        resample_packed(bars, list(PERIOD_FEATURES)),
        spec,
        at=lookups,
        only=indicators.is_first_rsi(spec),
    )
    columns = {
        f"{name}_{timeframe}": f"max(IF(timeframe = '{timeframe}', {name}, NULL))"
        for timeframe, names in PERIOD_FEATURES.items()
        for name in names
    }
    return aggregate_named(backfill_rsi(periods).groupBy("symbol", "ts"), **columns)


def _benchmark_features(
    signal_keys: DataFrame, bars: Series, benchmarks: Benchmarks
) -> DataFrame:
    benchmark_bars = benchmarks.bars_of(bars)
    return market_context(signal_keys, benchmark_bars, benchmarks).join(
        macd_context(signal_keys, benchmark_bars.unpack(), benchmarks), "ts"
    )


def with_features(
    signals: DataFrame,
    bars: Series,
    benchmarks: Benchmarks = Benchmarks(),
    sentiment: DataFrame | None = None,
) -> DataFrame:
    """Left-join bar features to signals on ``symbol`` and ``ts``, adding ``has_bar`` to flag matches.

    Signals must include ``break_level``, and bars must include open interest and funding. Features are computed once
    per distinct bar, in four concurrent jobs. Pass a precomputed ``sentiment`` panel to skip the sentiment job.
    """
    signal_keys = signals.select("symbol", "ts")
    aligned_keys = signal_keys.filter(on_grid("ts"))
    bar_df, period_df, benchmark_df, sentiment_df = run_concurrently(
        signals.sparkSession,
        [
            lambda: checkpoint(_bar_features(signal_keys, bars)),
            lambda: checkpoint(_period_features(signal_keys, bars)),
            lambda: checkpoint(_benchmark_features(signal_keys, bars, benchmarks)),
            lambda: (
                checkpoint(sentiment_index(bars, aligned_keys))
                if sentiment is None
                else sentiment
            ),
        ],
    )
    join_keys = ["symbol", "ts"]
    features = checkpoint(
        bar_df.join(period_df, join_keys)
        .join(benchmark_df, "ts", "left")
        .join(sentiment_df, "ts", "left")
    )
    require_unique(features, join_keys, "the feature panel")

    return signals.join(features, join_keys, "left").selectExpr(
        *signals.columns,
        "close IS NOT NULL AS has_bar",
        "atr_1h",
        "rsi_15m",
        "rsi_1h",
        "rsi_4h",
        "adx_1h",
        "try_divide(atr_1h, close) AS atr_pct",
        "try_divide(close - break_level, atr_1h) AS break_dist_atr",
        "vol_mult",
        "prior_1d_ret",
        *(f"{part}_{timeframe}" for timeframe in ("1h", "4h") for part in MACD_PARTS),
        *POSITIONING_FEATURES.outputs,
        "asset_vol_1h",
        "asset_vol_4h",
        "try_divide(gap, atr_1h) AS gap_from_1d_ma",
        "congestion",
        *(
            name
            for df in (sentiment_df, benchmark_df)
            for name in df.columns
            if name != "ts"
        ),
    )
