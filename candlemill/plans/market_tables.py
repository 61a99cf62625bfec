"""Build the market-wide tables used by downstream jobs and live trading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlemill.functions.times import ALL_TIME, Period
from candlemill.market.benchmarks import Benchmarks
from candlemill.market.frozen_regimes import FROZEN_AT, FrozenRegimes, benchmark_periods
from candlemill.market.regimes import combined_regime
from candlemill.market.sentiment import SENTIMENT_INPUTS, sentiment_index
from candlemill.market.strength import relative_strength
from candlemill.operators.resample import daily_bars
from candlemill.sources.bars import clean_bars, packed_bars, read_lake
from candlemill.sources.outputs import Run
from candlemill.sources.signals import read_signals
from candlemill.sources.symbols import filter_listed_symbols, read_watch_list


def read_filtered_lake(
    spark: SparkSession, lake: str, symbols: str = "", period: Period = ALL_TIME
) -> DataFrame:
    """Read raw bars from the lake, filtered by period and an optional watch list."""
    raw_bars = read_lake(spark, lake).filter(period.contains("ts"))
    return (
        filter_listed_symbols(raw_bars, read_watch_list(spark, symbols))
        if symbols
        else raw_bars
    )


def write_strength(run: Run, days: DataFrame) -> DataFrame:
    """Write a run's ``strength`` table from daily bars, ordered by day and symbol."""
    return run.table("strength", relative_strength(days), order=["bar_day", "symbol"])


def build_strength(
    spark: SparkSession,
    lake: str,
    out: str,
    symbols: str = "",
    period: Period = ALL_TIME,
) -> DataFrame:
    """Rank the symbols each day by their seven-day return, and record their liquidity."""
    with Run(spark, out) as run:
        return write_strength(
            run,
            daily_bars(clean_bars(read_filtered_lake(spark, lake, symbols, period))),
        )


def build_sentiment(
    spark: SparkSession,
    lake: str,
    out: str,
    symbols: str = "",
    period: Period = ALL_TIME,
) -> DataFrame:
    """Build the market sentiment panel on a complete 5-minute grid."""
    bars = packed_bars(
        read_filtered_lake(spark, lake, symbols, period), SENTIMENT_INPUTS
    )
    with Run(spark, out) as run:
        return run.table("sentiment", sentiment_index(bars))


def build_regimes(
    spark: SparkSession, lake: str, out: str, symbols: str = "", hindsight: bool = True
) -> DataFrame:
    """Classify the trend and volatility regime for each symbol and day.

    With ``hindsight=False``, each day's states are inferred only from returns up to that day, although the model
    is still fitted on the full history.
    """
    daily_df = daily_bars(clean_bars(read_filtered_lake(spark, lake, symbols)))
    with Run(spark, out) as run:
        return run.table("regimes", combined_regime(daily_df, hindsight))


def attach_regimes(
    spark: SparkSession,
    signals: str,
    lake: str,
    out: str,
    benchmark: str = Benchmarks.bench,
    frozen_at: str = FROZEN_AT,
) -> DataFrame:
    """Join each signal to the benchmark's daily and 4-hour regimes, using only periods completed by the signal time.

    The models are fitted once on bars before ``frozen_at``, saved to ``models.json`` and reloaded for inference.
    """
    bars = packed_bars(read_lake(spark, lake).filter(col("symbol") == benchmark))
    signal_times = read_signals(spark, signals).select("signal_id", "ts")
    with Run(spark, out) as run:
        FrozenRegimes.fit(bars, benchmark, frozen_at).save(
            spark, run.path("models.json")
        )
        models = FrozenRegimes.load(spark, run.path("models.json"))
        signal_regimes = signal_times.join(
            models.context(signal_times, benchmark_periods(bars, benchmark)),
            "ts",
            "left",
        )
        run.note |= {"benchmark": benchmark, "frozen_at": frozen_at}
        return run.table(
            "regimes", signal_regimes.drop("ts").withColumns(models.as_columns())
        )
