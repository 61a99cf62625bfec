"""High-level performance summary by market regime, relative strength band and probability band."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    when,
)

from candlemill.functions.aggregates import fraction_where
from candlemill.functions.text import state_label

PROBABILITY_BANDS = (0.90, 0.85, 0.80, 0.75, 0.70, 0.65, 0.60)


def with_score(trades: DataFrame, scores: DataFrame, score_col: str) -> DataFrame:
    """Add a model's ``score`` and a ``coverage`` status, which is ``SCORED`` or the reason the score is missing."""
    model_scores = scores.select(
        "trade_id", col(score_col).alias("score"), lit(True).alias("has_row")
    )
    coverage = expr(
        "IF(has_row, IF(score IS NULL, 'OOF_SCORE_NA', 'SCORED'), 'NO_OOF_ROW')"
    )
    return (
        trades.join(model_scores, "trade_id", "left")
        .withColumn("coverage", coverage)
        .drop("has_row")
    )


def _segment_columns() -> dict[str, Column]:
    strength, score = col("rs_pct"), col("score")
    bands = [
        when(score >= lower_bound, f"{lower_bound:.2f}")
        for lower_bound in PROBABILITY_BANDS
    ]
    return {
        "risk": when(col("risk_on") == 1, "RISK_ON").otherwise("NOT_RISK_ON"),
        "strength": when(strength <= 30, "<=30")
        .when(strength <= 50, "30-50")
        .when(strength <= 70, "50-70")
        .when(strength > 70, ">70"),
        "coverage": col("coverage"),
        "probability": coalesce(*bands, when(score.isNotNull(), "0.00")),
    }


def summarise_by_segment(scored_trades: DataFrame) -> DataFrame:
    """Aggregate trade count, share and performance by ``breakdown`` and ``segment``. Each trade counts once per breakdown."""
    segments = _segment_columns()
    segment_map = map_from_arrays(
        lit(list(segments)), array(*map(state_label, segments.values()))
    )
    return (
        scored_trades.select(
            "pnl_r",
            "win",
            "exit_final",
            explode(segment_map).alias("breakdown", "segment"),
        )
        .groupBy("breakdown", "segment")
        .agg(
            count("*").alias("n_trades"),
            (
                count("*") / F.sum(count("*")).over(Window.partitionBy("breakdown"))
            ).alias("trade_share"),
            avg("pnl_r").alias("mean_r"),
            fraction_where(col("win") == 1).alias("win_rate"),
            fraction_where(col("exit_final") == 2).alias("time_exit_rate"),
        )
    )
