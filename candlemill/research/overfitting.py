"""Statistics for detecting selection bias and overfitting across backtest variants.

The probabilistic and deflated Sharpe ratios follow Bailey and Lopez de Prado (2012, 2014); the probability of
backtest overfitting follows Bailey, Borwein, Lopez de Prado and Zhu (2017).
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    lit,
    min_by,
    percentile,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    to_date,
    try_divide,
    unix_date,
    var_pop,
    var_samp,
    when,
)

from candlemill.functions.aggregates import (
    safe_stddev,
    profit_factor,
    fraction_where,
    wilson_interval,
)
from candlemill.functions.numeric import clip, logit, normal_cdf, null_to_zero
from candlemill.operators.blocks import BlockSplits
from candlemill.operators.ordered import ntile_index
from candlemill.session import checkpoint

EULER_GAMMA = 0.5772156649
MIN_TRAIN_DAYS = 5
# Sharpe ratios are compared at this many decimals, so that summation order cannot break a true tie.
TIE_DECIMALS = 12


def daily_returns(trades: DataFrame, pnl_col: str = "pnl_r") -> DataFrame:
    """Sum ``pnl_col`` into ``ret`` per variant and ``exit_day``, zero-filling gaps across the overall date range.

    ``day_no`` is the zero-based index within ``n_days``. The result is checkpointed because every statistic here reads it.
    """
    by_day = trades.groupBy("variant", unix_date(to_date("exit_ts")).alias("day"))
    daily_pnl = checkpoint(by_day.agg(F.sum(pnl_col).alias("ret")))
    start, end = daily_pnl.agg(
        null_to_zero(F.min("day")), null_to_zero(F.max("day"))
    ).first()
    date_spine = (
        daily_pnl.select("variant")
        .distinct()
        .withColumn("day", explode(sequence(lit(start), lit(end))))
    )
    return checkpoint(
        date_spine.join(daily_pnl, ["variant", "day"], "left").select(
            "variant",
            date_from_unix_date("day").alias("exit_day"),
            (col("day") - start).alias("day_no"),
            lit(end - start + 1).alias("n_days"),
            null_to_zero("ret").alias("ret"),
        )
    )


def _effective_trials(
    standardised: DataFrame, n_variants: int, n_non_constant: int
) -> float:
    """Estimate the effective number of independent trials from the mean correlation between variants.

    The variance of a sum of standardised series equals the sum of their correlation matrix, which avoids a pairwise join.
    """
    mean_correlation = 0.0
    if n_non_constant > 1:
        variance = (
            standardised.groupBy("day_no")
            .agg(F.sum("z").alias("z"))
            .agg(var_samp("z"))
            .first()[0]
        )
        mean_correlation = round(
            (variance - n_non_constant) / (n_non_constant * (n_non_constant - 1)),
            TIE_DECIMALS,
        )
    return float(min(max(1 + (n_variants - 1) * (1 - mean_correlation), 1), n_variants))


def _expected_max_sharpe(n_trials: float, sharpe_stddev: float | None) -> float | None:
    if n_trials <= 1 or sharpe_stddev is None:
        return None
    quantile = NormalDist().inv_cdf
    expected_max_z = (1 - EULER_GAMMA) * quantile(
        1 - 1 / n_trials
    ) + EULER_GAMMA * quantile(1 - 1 / (n_trials * math.e))
    return max(sharpe_stddev, 1e-6) * expected_max_z


def _probabilistic_sharpe(benchmark_sharpe: Column) -> Column:
    sharpe = col("sharpe")
    variance = clip(
        1 - col("skew") * sharpe + (col("kurt") - 1) * sharpe * sharpe / 4,
        1e-12,
        math.inf,
    )
    return normal_cdf(
        (sharpe - benchmark_sharpe) * sqrt((col("n_days") - 1) / variance)
    )


def deflated_sharpe(returns: DataFrame) -> DataFrame:
    """Compute the probability that each variant's true Sharpe ratio exceeds 0 (``psr``) and exceeds ``sr0`` (``dsr``).

    ``sr0`` is the expected maximum Sharpe ratio of ``n_eff`` independent trials whose true Sharpe ratio is zero.
    """
    window = Window.partitionBy("variant")
    stddev = when(
        F.max("ret").over(window) > F.min("ret").over(window),
        stddev_samp("ret").over(window),
    )
    standardised = returns.withColumn(
        "z", try_divide(col("ret") - avg("ret").over(window), stddev)
    )
    moments = checkpoint(
        standardised.groupBy("variant", "n_days").agg(
            try_divide(avg("ret"), safe_stddev("ret")).alias("sharpe"),
            when(count("*") >= 3, avg(col("z") ** 3)).alias("skew"),
            when(count("*") >= 3, avg(col("z") ** 4)).alias("kurt"),
        )
    )
    n_variants, n_non_constant, sharpe_stddev = moments.agg(
        count("*"), count("sharpe"), stddev_samp("sharpe")
    ).first()
    n_trials = _effective_trials(standardised, n_variants, n_non_constant)
    sr0 = lit(_expected_max_sharpe(n_trials, sharpe_stddev)).cast("double")
    return moments.withColumns(
        {
            "n_eff": lit(n_trials),
            "sr0": sr0,
            "psr": _probabilistic_sharpe(lit(0.0)),
            "dsr": _probabilistic_sharpe(sr0),
        }
    )


def _pooled_sharpe(role: str) -> Column:
    """Compute the Sharpe ratio across the blocks in ``role`` from their counts, means and sums of squared deviations."""
    n, mean, sum_sq_dev, min_return, max_return = (
        when(col("role") == role, col(name))
        for name in ("n", "mean", "scatter", "low", "high")
    )
    pooled_mean = F.sum(n * mean) / F.sum(n)
    pooled_sum_sq_dev = (
        F.sum(sum_sq_dev + n * mean * mean) - F.sum(n) * pooled_mean * pooled_mean
    )
    has_variance = (F.max(max_return) > F.min(min_return)) & (pooled_sum_sq_dev > 0)
    return when(has_variance, pooled_mean / sqrt(pooled_sum_sq_dev / (F.sum(n) - 1)))


def overfitting_splits(
    returns: DataFrame, splits: BlockSplits = BlockSplits()
) -> DataFrame:
    """Return the best in-sample variant and its out-of-sample relative rank ``u`` for each set of test ``blocks``.

    Returns are pre-aggregated by block to avoid rescanning the daily rows for every split.
    """
    block_stats = (
        returns.filter(col("n_days") >= splits.n_blocks)
        .groupBy(
            "variant",
            ntile_index(col("day_no"), col("n_days"), splits.n_blocks).alias("block"),
        )
        .agg(
            count("*").alias("n"),
            avg("ret").alias("mean"),
            (var_pop("ret") * count("*")).alias("scatter"),
            F.min("ret").alias("low"),
            F.max("ret").alias("high"),
        )
    )
    sharpes = checkpoint(
        block_stats.join(broadcast(splits.roles(returns.sparkSession)), "block")
        .groupBy("blocks", "variant")
        .agg(
            F.sum(when(col("role") == "train", col("n"))).alias("n_train"),
            _pooled_sharpe("train").alias("train"),
            _pooled_sharpe("test").alias("test"),
        )
    )
    candidate = struct(
        *(col(name).alias(f"best_{name}") for name in ("variant", "train", "test"))
    )
    best_variants = (
        sharpes.filter((col("n_train") >= MIN_TRAIN_DAYS) & col("train").isNotNull())
        .groupBy("blocks")
        .agg(
            min_by(candidate, struct(-F.round("train", TIE_DECIMALS), "variant")).alias(
                "winner"
            )
        )
        .select("blocks", "winner.*")
    )
    sharpe_diff = F.round(col("best_test") - col("test"), TIE_DECIMALS)
    average_rank = count_if(sharpe_diff > 0) + (count_if(sharpe_diff == 0) + 1) / 2
    return (
        sharpes.join(broadcast(best_variants.dropna()), "blocks")
        .withColumnsRenamed({"best_train": "train_sharpe"})
        .groupBy(
            "blocks",
            "best_variant",
            "train_sharpe",
            col("best_test").alias("test_sharpe"),
        )
        .agg(clip(average_rank / count("test"), 0.000001, 0.999999).alias("u"))
        .withColumns({"logit": logit("u"), "overfit": col("u") <= 0.5})
    )


def summarise_robustness(
    trades: DataFrame, sharpes: DataFrame, splits: DataFrame, pnl_col: str = "pnl_r"
) -> DataFrame:
    """Return one row with pooled trade statistics, the best variant's ``deflated_sharpe`` and the overfitting probability.

    ``splits`` is the output of ``overfitting_splits``.
    """
    win_rate = fraction_where(col(pnl_col) > 0)
    win_low, win_high = wilson_interval(win_rate, count("*"))
    trade_stats = trades.agg(
        count("*").alias("n_trades"),
        win_rate.alias("win_rate"),
        win_low.alias("win_low"),
        win_high.alias("win_high"),
        profit_factor(pnl_col).alias("profit_factor"),
        avg(pnl_col).alias("avg_r"),
    )
    best_variant = (
        sharpes.filter(col("sharpe").isNotNull())
        .orderBy(F.round("sharpe", TIE_DECIMALS).desc(), "variant")
        .limit(1)
        .select(col("variant").alias("best_variant"), "sharpe", "psr", "dsr")
    )
    pbo_stats = splits.agg(
        count("*").cast("int").alias("n_splits"),
        fraction_where(col("overfit")).alias("pbo"),
        *(
            percentile("logit", pct / 100).alias(f"logit_q{pct}")
            for pct in (10, 50, 90)
        ),
    )
    combined = trade_stats.unionByName(
        best_variant, allowMissingColumns=True
    ).unionByName(pbo_stats, allowMissingColumns=True)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))
