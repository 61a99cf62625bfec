"""Daily relative strength and liquidity across symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    lag,
    last,
    lit,
    rank,
    to_date,
    try_divide,
)

from candlemill.functions.numeric import finite_or_null

STRENGTH_DAYS = 7


def relative_strength(daily_bars: DataFrame, length: int = STRENGTH_DAYS) -> DataFrame:
    """Compute each symbol's return percentile rank and median dollar volume over its last ``length`` daily bars.

    Both windows run over daily bars, so a partition holds either one row per day or one row per symbol.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("bar_day")
    liquidity = F.percentile(col("close") * col("volume"), 0.5).over(
        symbol_window.rowsBetween(1 - length, 0)
    )
    returns = daily_bars.select(
        "symbol",
        "bar_day",
        finite_or_null(
            try_divide("close", lag("close", length).over(symbol_window)) - 1
        ).alias("ret_7d"),
        liquidity.alias("usd_vol_med_24h"),
    ).filter(col("ret_7d").isNotNull())

    rank_window = Window.partitionBy("bar_day").orderBy(desc("ret_7d"))
    n = count("*").over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    average_rank = (rank().over(rank_window) + count("*").over(rank_window)) / 2
    percentile = 100 * (n - average_rank) / greatest(n - 1, lit(1))
    return returns.select(
        "symbol", "bar_day", "ret_7d", percentile.alias("rs_pct"), "usd_vol_med_24h"
    )


def join_strength(
    df: DataFrame, strength: DataFrame, day_keys: DataFrame, lag_days: int = 0
) -> DataFrame:
    """As-of join ``rs_pct`` and ``usd_vol_med_24h`` from the symbol's latest strength row on or before each row's day.

    ``day_keys`` must hold the distinct ``symbol`` and ``bar_day`` pairs of ``df``. ``peak_usd_volume`` is the symbol's
    maximum ``usd_vol_med_24h`` over its full history. Same-day strength depends on that day's close; pass
    ``lag_days=1`` to avoid that look-ahead.
    """
    ranked = strength.selectExpr(
        "symbol",
        f"bar_day + {lag_days} AS bar_day",
        "struct(rs_pct, usd_vol_med_24h) AS own",
    )
    is_lookup_row = col("own").isNull()
    symbol_window = Window.partitionBy("symbol").orderBy("bar_day", is_lookup_row)
    running_window = symbol_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = symbol_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    strength_asof = (
        ranked.unionByName(
            day_keys.select("symbol", "bar_day"), allowMissingColumns=True
        )
        .withColumn("latest", last("own", ignorenulls=True).over(running_window))
        .withColumn("peak_usd_volume", F.max("own.usd_vol_med_24h").over(full_window))
        .filter(is_lookup_row)
        .select("symbol", "bar_day", "latest.*", "peak_usd_volume")
    )
    return (
        df.withColumn("bar_day", to_date("ts"))
        .join(strength_asof, ["symbol", "bar_day"])
        .drop("bar_day")
    )
