"""Features of the two benchmark symbols at given timestamps.

Each function returns one row per distinct ``ts`` in ``timestamps``, ready to be joined to events of any symbol.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, lit, when

from candlemill.functions.expressions import derive, aggregate_named
from candlemill.functions.times import WEEK, on_grid
from candlemill.market.indicators import macd
from candlemill.market.positioning import FORWARD_FILLED_FUNDING, OPEN_INTEREST_Z
from candlemill.market.regimes import volatility_and_trend
from candlemill.operators.history import (
    Indicators,
    with_daily_history,
    compute_indicators,
)
from candlemill.operators.resample import days_of, resample
from candlemill.operators.series import Series
from candlemill.session import checkpoint

MACD_CONTEXT = (
    ("line", "4h"),
    ("signal", "4h"),
    ("hist", "4h"),
    ("slope", "4h"),
    ("slope", "1h"),
)


@dataclass(frozen=True)
class Benchmarks:
    """``lead`` is the market leader; ``bench`` is the symbol whose MACD is used to filter entries."""

    lead: str = "KORVUSD"
    bench: str = "ELUVUSD"

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter to the two benchmark symbols. The predicate is pushed down to the scan."""
        return df.filter(col("symbol").isin(self.lead, self.bench))

    def bars_of(self, bars: Series) -> Series:
        """Return the benchmarks' packed bars, checkpointed so that downstream reads do not scan other symbols."""
        return bars.with_slabs(checkpoint(self.rows_of(bars.slabs)))

    def lookups(self, timestamps: DataFrame) -> DataFrame:
        """Build lookup keys by pairing each ``ts`` with each benchmark ``symbol``."""
        return timestamps.select(
            "ts", explode(lit(sorted({self.lead, self.bench}))).alias("symbol")
        )

    def side_by_side(self, features: DataFrame) -> DataFrame:
        """Pivot the results for ``lookups`` to one row per ``ts``, with ``lead_`` and ``bench_`` columns."""
        with_roles = features.withColumns(
            {
                "is_lead": col("symbol") == self.lead,
                "is_bench": col("symbol") == self.bench,
            }
        )
        agg_exprs = {
            f"{role}_{name}": f"max(IF(is_{role}, {name}, NULL))"
            for role in ("lead", "bench")
            for name in features.columns
            if name not in ("symbol", "ts")
        }
        return aggregate_named(with_roles.groupBy("ts"), **agg_exprs)


def market_context(
    timestamps: DataFrame, benchmark_bars: Series, benchmarks: Benchmarks = Benchmarks()
) -> DataFrame:
    """Return both benchmarks' volatility level and trend from completed days, and latest funding and open interest."""
    lookup_keys = benchmarks.lookups(timestamps)
    daily = with_daily_history(
        days_of(benchmark_bars), volatility_and_trend(), at=lookup_keys
    )
    latest = compute_indicators(
        benchmark_bars,
        FORWARD_FILLED_FUNDING | Indicators.plain(oi_z_7d=OPEN_INTEREST_Z),
        at=lookup_keys,
    )
    return benchmarks.side_by_side(daily.unionByName(latest, allowMissingColumns=True))


def _resample_closes(
    bars: DataFrame, symbol: str, timeframes: Sequence[str], label_by_end: bool
) -> Series:
    resampled = resample(bars.filter(col("symbol") == symbol), timeframes, label_by_end)
    return Series.pack(
        resampled.select("timeframe", "ts", "close"), ["timeframe"], WEEK
    )


def macd_context(
    timestamps: DataFrame,
    bars: DataFrame,
    benchmarks: Benchmarks = Benchmarks(),
    however_old: bool = False,
) -> DataFrame:
    """Return the benchmark's MACD from completed 4-hour and hourly periods.

    Timestamps off the 5-minute grid or after a timeframe's last period get nulls, unless ``however_old`` is set.
    """
    closes = _resample_closes(bars, benchmarks.bench, ["1h", "4h"], label_by_end=True)
    last_labels = aggregate_named(
        closes.slabs.groupBy("timeframe"), last_label="max(array_max(ts))"
    )
    lookup_keys = timestamps.selectExpr("ts", "explode(array('1h', '4h')) AS timeframe")
    macd_df = (
        compute_indicators(closes, macd(slope_periods=1), at=lookup_keys)
        .join(broadcast(last_labels), "timeframe", "left")
        .withColumn(
            "usable",
            when(
                on_grid("ts") & expr("ts <= last_label") | however_old, col("timeframe")
            ),
        )
    )
    agg_exprs = {
        f"bench_{part}_{timeframe}": f"max(IF(usable = '{timeframe}', macd_{part}, NULL))"
        for part, timeframe in MACD_CONTEXT
    }
    both_positive = "IF(bench_line_4h > 0 AND bench_hist_4h > 0, 1, 0)"
    return derive(
        aggregate_named(macd_df.groupBy("ts"), **agg_exprs),
        bench_both_pos_4h=both_positive,
    )


def macd_regime(
    timestamps: DataFrame, bars: DataFrame, benchmarks: Benchmarks = Benchmarks()
) -> DataFrame:
    """Return the benchmark's MACD ``hist``, ``slope`` and ``regime_up`` for each timestamp.

    Uses the entire 4-hour period that contains or precedes the timestamp. If there is none, ``regime_up`` is true.
    """
    closes = _resample_closes(bars, benchmarks.bench, ["4h"], label_by_end=False)
    macd_df = compute_indicators(
        closes,
        macd(slope_periods=1, warm_up=False),
        at=timestamps.selectExpr("ts", "'4h' AS timeframe"),
    )
    regime_up = "coalesce(macd_hist > 0, true)"
    return macd_df.selectExpr(
        "ts", "macd_hist AS hist", "macd_slope AS slope", f"{regime_up} AS regime_up"
    )
