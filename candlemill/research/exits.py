"""Stop-loss and take-profit analysis: returns, holding times and excursions by exit class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    explode,
    lit,
    lower,
    map_from_arrays,
    try_divide,
    when,
)

from candlemill.functions.aggregates import fraction_where, sum_where
from candlemill.functions.numeric import finite_or_null, null_to_false
from candlemill.functions.times import HOUR, seconds_between
from candlemill.operators.quantiles import describe, quantile_from_ranks, value_ranks
from candlemill.session import checkpoint
from candlemill.sources.columns import add_missing_columns

# (exit class, exit_reason substring, exit_final code), in order of match priority.
EXIT_CLASSES = (("TIME", "time", 2), ("SL", "sl", 0), ("TP", "tp", 1))
MEASURES = (
    "pnl_r",
    "mae_over_atr",
    "mfe_over_atr",
    "hours_in_trade",
    "mfe_frac_tp",
    "mae_frac_sl",
)
QUANTILES = {"q05": 0.05, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}
# Exit class -> (column measuring the excursion towards the opposite exit, percentage thresholds to report).
NEAR_MISS_THRESHOLDS = {
    "SL": ("mfe_frac_tp", (25, 50, 75, 90)),
    "TP": ("mae_frac_sl", (50, 75, 90, 100)),
}


def _excursion_fraction(excursion: str, level: str) -> Column:
    return finite_or_null(
        try_divide(
            F.col(excursion) * F.col("atr_at_entry"),
            F.abs(F.col(level) - F.col("entry")),
        )
    )


def with_exit_measures(trades: DataFrame) -> DataFrame:
    """Add ``exit_class`` and the derived ``MEASURES`` to deduplicated trades."""
    by_reason = [
        when(lower("exit_reason").contains(substring), name)
        for name, substring, _ in EXIT_CLASSES
    ]
    by_code = [
        when(F.col("exit_final") == code, name) for name, _, code in EXIT_CLASSES
    ]
    return add_missing_columns(
        trades, {"exit_reason": "string", "exit_final": "int"}
    ).withColumns(
        {
            "exit_class": coalesce(*by_reason, *by_code, lit("OTHER")),
            "hours_in_trade": seconds_between("entry_ts", "exit_ts") / HOUR,
            "mfe_frac_tp": _excursion_fraction("mfe_over_atr", "tp"),
            "mae_frac_sl": _excursion_fraction("mae_over_atr", "sl"),
        }
    )


def exit_counts(trades: DataFrame) -> DataFrame:
    """Count the trades in each exit class as ``n_trades``."""
    return trades.groupBy("exit_class").agg(count("*").alias("n_trades"))


def exit_quantiles(trades: DataFrame) -> DataFrame:
    """Compute the mean and exact quantiles of each measure by exit class."""
    keys = ["exit_class", "measure_name"]
    unpivoted = trades.unpivot("exit_class", list(MEASURES), "measure_name", "value")
    return (
        exit_counts(trades)
        .withColumn("measure_name", explode(lit(list(MEASURES))))
        .join(describe(unpivoted, keys, "value", QUANTILES), keys, "left")
        .fillna(0, ["n_values"])
        .select(*keys, "n_trades", "n_values", "mean_value", *QUANTILES)
    )


def summarise_near_misses(trades: DataFrame) -> DataFrame:
    """Summarise how close stop-loss exits came to their target, and take-profit exits to their stop."""
    excursion = coalesce(
        *(
            when(F.col("exit_class") == name, F.col(col))
            for name, (col, _) in NEAR_MISS_THRESHOLDS.items()
        )
    )
    levels = sorted(
        {level for _, pcts in NEAR_MISS_THRESHOLDS.values() for level in pcts}
    )
    n = F.sum("n_equal")
    reach_rates = [
        sum_where("n_equal", F.round("way", 9) >= level / 100) / n for level in levels
    ]
    is_reported = coalesce(
        *(
            when(F.col("exit_class") == name, F.col("level_pct").isin(*pcts))
            for name, (_, pcts) in NEAR_MISS_THRESHOLDS.items()
        )
    )
    return (
        value_ranks(trades.withColumn("way", excursion), ["exit_class"], "way")
        .groupBy("exit_class")
        .agg(
            n.alias("n_values"),
            (F.sum(F.col("way") * F.col("n_equal")) / n).alias("mean_value"),
            quantile_from_ranks("way", 0.5).alias("q50"),
            quantile_from_ranks("way", 0.9).alias("q90"),
            map_from_arrays(lit(levels), array(*reach_rates)).alias("reached"),
        )
        .select("*", explode("reached").alias("level_pct", "reach_rate"))
        .filter(is_reported)
        .select(
            "exit_class",
            "level_pct",
            "n_values",
            "reach_rate",
            "mean_value",
            "q50",
            "q90",
        )
    )


def summarise_time_exits(trades: DataFrame) -> DataFrame:
    """Aggregate the trade count, returns and holding time of time-based exits, grouped by profitability."""
    time_exits = trades.filter(F.col("exit_class") == "TIME").withColumn(
        "profitable", null_to_false(F.col("pnl_r") > 0)
    )
    medians = describe(time_exits, ["profitable"], "pnl_r", {"median_r": 0.5}).select(
        "profitable", "median_r"
    )
    means = time_exits.groupBy("profitable").agg(
        count("*").alias("n_trades"),
        avg("pnl_r").alias("mean_r"),
        avg("hours_in_trade").alias("mean_hours"),
    )
    return means.join(medians, "profitable", "left")


def exit_mix_by_score(
    trades: DataFrame, scores: DataFrame, score_col: str = "p_trees", n_bins: int = 10
) -> DataFrame:
    """Aggregate returns and exit class rates by equal-frequency score bin. Unscored trades go in bin -1."""
    outcomes = trades.select(
        "trade_id", "exit_class", "pnl_r", "mfe_over_atr", "mae_over_atr"
    )
    scored = checkpoint(
        outcomes.join(
            scores.select("trade_id", F.col(score_col).alias("score")),
            "trade_id",
            "left",
        )
    )
    quantiles = {f"edge_{k}": k / n_bins for k in range(n_bins + 1)}
    edges = describe(scored, [], "score", quantiles).select(*quantiles).first()
    inner_edges = sorted(set(edges) - {None})[1:-1]
    bin_index = sum(
        ((F.col("score") > edge).cast("int") for edge in inner_edges), lit(0)
    )
    return scored.groupBy(
        when(F.col("score").isNull(), -1).otherwise(bin_index).alias("bin")
    ).agg(
        count("*").alias("n_trades"),
        *(
            fraction_where(F.col("exit_class") == name).alias(f"{name.lower()}_rate")
            for name in ("TP", "SL", "TIME", "OTHER")
        ),
        avg("score").alias("mean_score"),
        avg("pnl_r").alias("mean_r"),
        F.sum("pnl_r").alias("sum_r"),
        avg("mfe_over_atr").alias("mean_mfe"),
        avg("mae_over_atr").alias("mean_mae"),
    )
