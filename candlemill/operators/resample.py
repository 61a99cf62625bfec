"""Resample bars to longer periods and gap-fill them onto a regular time grid."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    last,
    lead,
    lit,
    row_number,
    sequence,
    to_date,
    unix_seconds,
    when,
)

from candlemill.functions.expressions import derive, aggregate_named
from candlemill.functions.times import BAR, DAY, TIMEFRAMES, ceil_time, floor_time
from candlemill.operators.series import Series
from candlemill.session import checkpoint_with_partitioning

PERIOD_KEYS = ("symbol", "timeframe")
BAR_AGGREGATIONS = {
    "open": "min_by(open, ts)",
    "high": "max(high)",
    "low": "min(low)",
    "close": "max_by(close, ts)",
    "volume": "sum(volume)",
    "n_bars": "sum(n_bars)",
}


def _explode_timeframes(timeframes: Sequence[str]) -> Column:
    """Return a generator column that yields each ``timeframe`` and its ``width`` in seconds."""
    map_entries = ", ".join(f"'{name}', {TIMEFRAMES[name]}" for name in timeframes)
    return explode(F.expr(f"map({map_entries})")).alias("timeframe", "width")


def roll_up(
    bars: DataFrame, period: Column, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Aggregate the bar count and available OHLCV columns per key and period. The input may already be rolled up."""
    aggs = {
        name: expr for name, expr in BAR_AGGREGATIONS.items() if name in bars.columns
    }
    aggs.setdefault("n_bars", "count(*)")
    return aggregate_named(
        bars.groupBy(*keys, period.alias("_period")), **aggs
    ).withColumnRenamed("_period", "ts")


def resample(
    bars: DataFrame, timeframes: Sequence[str], label_by_end: bool = False
) -> DataFrame:
    """Resample bars to one row per symbol, timeframe and non-empty UTC period.

    Periods are closed and labelled on the left, or on the right with ``label_by_end``. No period crosses midnight,
    so a single shuffle by day is enough. Bars are pre-aggregated to the finest period before exploding by timeframe.
    """
    round_time = ceil_time if label_by_end else floor_time
    by_day = bars.withColumn("_day", round_time("ts", DAY)).repartition(
        "symbol", "_day"
    )
    base_bars = roll_up(
        by_day,
        round_time("ts", math.gcd(*(TIMEFRAMES[name] for name in timeframes))),
        ["symbol", "_day"],
    )
    exploded = base_bars.select("*", _explode_timeframes(timeframes))
    return roll_up(
        exploded, round_time("ts", col("width")), [*PERIOD_KEYS, "_day"]
    ).drop("_day")


def daily_bars(bars: DataFrame) -> DataFrame:
    """Aggregate bars to one row per symbol and non-empty UTC ``bar_day``; ``ts`` is the start of the day."""
    return roll_up(bars, floor_time("ts", DAY)).withColumn("bar_day", to_date("ts"))


def days_of(bars: Series) -> DataFrame:
    """Compute ``daily_bars`` from bars packed by day, without a shuffle. Each row keeps its ``slab``."""
    return bars.slabs.selectExpr(
        "symbol",
        "slab",
        "date_from_unix_date(int(slab)) AS bar_day",
        f"timestamp_seconds(slab * {DAY}) AS ts",
        "array_max(high) AS high",
        "array_min(low) AS low",
        "element_at(close, -1) AS close",
        "aggregate(volume, 0D, (total, part) -> total + part) AS volume",
    )


def resample_packed(bars: Series, timeframes: Sequence[str]) -> Series:
    """Compute the highs, lows and closes of ``resample`` within each packed day, without a shuffle."""
    # n is 1-based, so seconds[n] is the next bar. Bar n ends its period if the next bar is in a different one.
    is_period_end = (
        "n = size(seconds) OR seconds[n - 1] div width != seconds[n] div width"
    )
    with_boundaries = (
        derive(
            bars.slabs,
            seconds=f"transform(ts, time -> unix_seconds(time) - slab * {DAY})",
        )
        .select("*", _explode_timeframes(timeframes))
        .transform(
            derive, lasts=f"filter(sequence(1, size(seconds)), n -> {is_period_end})"
        )
        .transform(
            derive,
            lengths="transform(lasts, (n, i) -> n - coalesce(get(lasts, i - 1), 0))",
        )
    )
    periods = with_boundaries.selectExpr(
        *PERIOD_KEYS,
        "slab",
        f"transform(lasts, n -> timestamp_seconds(slab * {DAY} + seconds[n - 1] div width * width)) AS ts",
        "zip_with(lasts, lengths, (n, length) -> array_max(slice(high, n - length + 1, length))) AS high",
        "zip_with(lasts, lengths, (n, length) -> array_min(slice(low, n - length + 1, length))) AS low",
        "transform(lasts, n -> close[n - 1]) AS close",
    )
    max_slabs = bars.max_slabs * len(timeframes)
    return Series(
        checkpoint_with_partitioning(periods),
        PERIOD_KEYS,
        DAY,
        max_slabs,
        local_keys=("timeframe",),
    )


def _build_date_spine(aligned_bars: Series) -> DataFrame:
    """Return every day in each symbol's date range, with the close and funding rate carried into that day."""
    symbol_window = Window.partitionBy("symbol").orderBy("traded")
    daily_summary = aligned_bars.slabs.filter("size(ts) > 0").selectExpr(
        "symbol",
        "slab AS traded",
        "close[0] AS first_close",
        "element_at(close, -1) AS last_close",
        "try_element_at(array_compact(funding_rate), -1) AS last_funding",
    )
    traded_days = daily_summary.withColumns(
        {
            "close_before": coalesce(
                lag("last_close").over(symbol_window), "first_close"
            ),
            "funding_before": last("last_funding", True).over(
                symbol_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "through": coalesce(lead("traded").over(symbol_window) - 1, "traded"),
        }
    )
    return traded_days.withColumn(
        "slab", explode(sequence("traded", "through"))
    ).selectExpr(
        "symbol",
        "slab",
        "IF(slab > traded, last_close, close_before) AS close_before",
        "coalesce(IF(slab > traded, last_funding, NULL), funding_before) AS funding_before",
    )


def fill_grid(bars: Series) -> DataFrame:
    """Build a 5-minute grid from each symbol's first day to its last, forward-filling close and funding rate.

    Off-grid bars are ignored. Values are filled across days using daily summaries, and within a day using its bars.
    Each bar is then exploded to the steps before the next bar, so the grid itself is never shuffled or sorted.
    """
    aligned_bars = bars.on_grid(BAR)
    day_window = Window.partitionBy("symbol", "slab").orderBy("ts")
    cumulative_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    day_start = col("slab") * DAY
    epoch_seconds = unix_seconds("ts")
    fill_columns = {
        "first_step": when(row_number().over(day_window) == 1, day_start).otherwise(
            epoch_seconds
        ),
        "last_step": coalesce(lead(epoch_seconds).over(day_window), day_start + DAY)
        - BAR,
        "funding_so_far": last("funding_rate", True).over(cumulative_window),
    }
    return (
        _build_date_spine(aligned_bars)
        .join(aligned_bars.slabs.hint("merge"), aligned_bars.slab_key, "left")
        .selectExpr(
            "symbol",
            "slab",
            "close_before",
            "funding_before",
            "inline_outer(arrays_zip(ts, close, volume, funding_rate))",
        )
        .withColumns(fill_columns)
        .withColumn("step", explode(sequence("first_step", "last_step", lit(BAR))))
        .withColumn("age", col("step") - epoch_seconds)
        .selectExpr(
            "symbol",
            "timestamp_seconds(step) AS ts",
            "age <=> 0 AS has_bar",
            "IF(age = 0, close, NULL) AS close",
            "IF(age = 0, volume, NULL) AS volume",
            "IF(age >= 0, close, close_before) AS close_filled",
            "coalesce(IF(age >= 0, funding_so_far, NULL), funding_before) AS funding_filled",
        )
    )
