"""Entry-quality features that measure breakout recency and price consolidation at each bar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import try_divide

from candlemill.functions.expressions import derive
from candlemill.functions.times import BARS_PER_DAY, BARS_PER_HOUR, DAY, MICROS
from candlemill.market.timeframes import hourly_atr, join_hourly, with_daily_channel
from candlemill.operators import rolling
from candlemill.operators.history import Indicators, compute_indicators
from candlemill.operators.series import Series
from candlemill.sources.tables import ENTRY_QUALITY_FEATURES

ONE_DAY_RETURN = rolling.simple_return("close", BARS_PER_DAY)


def mark_breakouts(bars: Series) -> Series:
    """Add ``break_ts``: the bar's timestamp if its high reaches the daily channel's upper bound, otherwise null."""
    breakout_expr = (
        "zip_with(high, ts, (price, time) -> IF(price >= upper_days, time, NULL))"
    )
    return bars.with_slabs(
        derive(with_daily_channel(bars), break_ts=breakout_expr).drop("upper_days")
    )


def entry_quality() -> Indicators:
    """Define days since the last breakout, the last hour's range, one-day return and three-day volatility.

    Requires the ``break_ts`` column from ``mark_breakouts``.
    """
    stats = {
        "bar_ts": "ts",
        "break_ts": "break_ts",
        "top": rolling.highest("high", BARS_PER_HOUR),
        "bottom": rolling.lowest("low", BARS_PER_HOUR),
    }
    outputs = {
        "bar_ts": "bar_ts",
        "days_since_prev_break": f"(unix_micros(bar_ts) - unix_micros(break_ts)) / {DAY * MICROS}",
        "consolidation_range": "top - bottom",
    }
    return Indicators(
        stats, outputs, filled=frozenset({"break_ts"})
    ) | Indicators.plain(
        prior_1d_ret=ONE_DAY_RETURN,
        rv_3d=rolling.deviation(rolling.log_return("close"), 3 * BARS_PER_DAY),
    )


def entry_quality_features(
    bars: Series, lookup_keys: DataFrame | None = None
) -> DataFrame:
    """Compute the four entry-quality features for every bar, or as of each ``symbol`` and ``ts`` in ``lookup_keys``."""
    return (
        join_hourly(
            compute_indicators(mark_breakouts(bars), entry_quality(), lookup_keys),
            hourly_atr(bars),
            "bar_ts",
        )
        .withColumn(
            "consolidation_range_atr", try_divide("consolidation_range", "atr_1h")
        )
        .select("symbol", "ts", *ENTRY_QUALITY_FEATURES)
    )
