"""Data completeness metrics for the bar lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, percentile

from candlemill.functions.aggregates import sum_where
from candlemill.functions.numeric import nullify_non_finite, null_to_zero
from candlemill.functions.times import WEEK, bucket, seconds_between
from candlemill.session import checkpoint
from candlemill.sources.bars import POSITIONING, deduplicate_bars

GAP_FACTOR = 1.5


def lake_health(lake: DataFrame) -> DataFrame:
    """Compute per-symbol row and bar counts, open interest and funding coverage, bar intervals in seconds, and gaps.

    Bars are pre-aggregated to counts per week and interval length. A symbol's intervals sum to its time span, so
    there are few distinct lengths and the exact median is cheap to compute.
    """
    week_window = Window.partitionBy("symbol", "week").orderBy("ts")
    interval_counts = checkpoint(
        nullify_non_finite(deduplicate_bars(lake, POSITIONING))
        .withColumn("week", bucket("ts", WEEK))
        .withColumn("step", seconds_between(lag("ts").over(week_window), "ts"))
        .groupBy("symbol", "week", "step")
        .agg(
            count("*").alias("n"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *(count(name).alias(name) for name in POSITIONING),
        )
    )
    symbol_window = Window.partitionBy("symbol")
    prior_weeks_window = symbol_window.orderBy("week").rangeBetween(
        Window.unboundedPreceding, -1
    )
    cross_week_interval = seconds_between(
        F.max("last_ts").over(prior_weeks_window), "first_ts"
    )
    symbol_stats = (
        interval_counts.withColumn("step", coalesce("step", cross_week_interval))
        .withColumn(
            "median_step", percentile("step", 0.5, col("n")).over(symbol_window)
        )
        .groupBy("symbol")
        .agg(
            F.sum("n").alias("n_bars"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            (F.sum("open_interest") / F.sum("n")).alias("open_interest_coverage"),
            (F.sum("funding_rate") / F.sum("n")).alias("funding_coverage"),
            F.min("step").alias("min_step"),
            F.max("median_step").alias("median_step"),
            F.max("step").alias("max_step"),
            null_to_zero(
                sum_where("n", col("step") > GAP_FACTOR * col("median_step"))
            ).alias("n_gaps"),
        )
    )
    return (
        lake.groupBy("symbol")
        .agg(count("*").alias("n_rows"))
        .join(symbol_stats, "symbol")
    )
