"""Funding statistics from sparse settlements, equivalent to forward-filling the rates onto a 5-minute grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    last,
    lead,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    upper,
    when,
)

from candlemill.functions.times import (
    BAR,
    BARS_PER_DAY,
    WEEK,
    bucket,
    ceil_time,
    add_seconds,
)
from candlemill.market.positioning import FUNDING_SUM_SPAN
from candlemill.operators.asof import lookup_asof
from candlemill.operators.dedupe import keep_last


def rate_changes(settlements: DataFrame) -> DataFrame:
    """Return the latest settled ``rate`` per upper-cased ``symbol`` and effective ``ts``, rounded up to 5 minutes."""
    non_null_rates = settlements.filter(col("funding_rate").isNotNull()).select(
        upper("symbol").alias("symbol"),
        ceil_time("funding_ts", BAR).alias("ts"),
        col("funding_rate").alias("rate"),
        struct("funding_ts", "settlement_id").alias("recency"),
    )
    return keep_last(non_null_rates, ["symbol", "ts"], "recency").drop("recency")


def _trailing_week_rates(timestamps: DataFrame, changes: DataFrame) -> DataFrame:
    """For each timestamp (``end``), return the rate in effect at the start of its trailing week and later changes."""
    window_start = add_seconds("end", BAR - WEEK)
    windows = timestamps.selectExpr("symbol", "ts AS end")
    initial_rates = lookup_asof(
        windows.select("symbol", window_start.alias("ts")), changes, ["symbol"]
    ).dropna()
    later_changes = (
        windows.withColumn(
            "week", explode(sequence(bucket(window_start, WEEK), bucket("end", WEEK)))
        )
        .join(changes.withColumn("week", bucket("ts", WEEK)), ["symbol", "week"])
        .filter((col("ts") > window_start) & (col("ts") <= col("end")))
    )
    return initial_rates.withColumn("end", add_seconds("ts", WEEK - BAR)).unionByName(
        later_changes.drop("week")
    )


def funding_at(timestamps: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the funding rate, 7-day z-score and 3-day sum from ``rate_changes`` at distinct grid-aligned timestamps.

    The grid is never materialised: each rate is weighted by the number of steps it was in effect.
    """
    ordered_window = Window.partitionBy("symbol", "end").orderBy("ts")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    age = bucket("end", BAR) - bucket("ts", BAR) + 1
    next_age = lead(age, 1, 0).over(ordered_window)
    rate_intervals = _trailing_week_rates(timestamps, changes).select(
        "symbol",
        "end",
        "rate",
        last("rate").over(full_window).alias("current"),
        (age - next_age).alias("steps"),
        (
            least(age, lit(FUNDING_SUM_SPAN)) - least(next_age, lit(FUNDING_SUM_SPAN))
        ).alias("recent_steps"),
    )
    # Centre on the current rate so that a constant week has a variance and z-score of exactly zero.
    offset = col("rate") - col("current")
    n_steps = F.sum("steps")
    mean_offset = F.sum(col("steps") * offset) / n_steps
    variance = greatest(
        F.sum(col("steps") * offset * offset) / n_steps - mean_offset * mean_offset,
        lit(0),
    )
    has_min_history = n_steps >= BARS_PER_DAY
    return rate_intervals.groupBy("symbol", col("end").alias("ts")).agg(
        F.max("current").alias("funding_rate"),
        when(has_min_history, (0 - mean_offset) / (sqrt(variance) + 1e-12)).alias(
            "funding_z_7d"
        ),
        when(has_min_history, F.sum(col("recent_steps") * col("rate"))).alias(
            "funding_rollsum_3d"
        ),
    )
