"""A deterministic sample of trades for validating live scoring against research.

Feature errors are most common at period boundaries, so entries in minute 0 or 55 are oversampled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    lit,
    min_by,
    minute,
    struct,
    trunc,
    unix_micros,
    xxhash64,
)

from candlemill.functions.text import normalise_symbol
from candlemill.session import checkpoint


@dataclass(frozen=True)
class SamplePlan:
    """Sampling configuration: trade count, symbol count, fraction of period-boundary trades and seed."""

    n_trades: int = 800
    n_symbols: int = 20
    boundary_share: float = 0.25
    seed: int = 42


def _sample_boundary_trades(candidates: DataFrame, quota: int) -> DataFrame:
    """Sample boundary trades, taking each symbol's earliest and latest first and the rest in hash order."""
    boundary = candidates.filter("is_boundary")
    entry_micros = unix_micros("entry_ts")
    endpoints = boundary.groupBy("symbol").agg(
        array(
            *(
                min_by("trade_id", struct(sort_key, "trade_id"))
                for sort_key in (entry_micros, -entry_micros)
            )
        ).alias("ends")
    )
    endpoints_first = array_contains("ends", col("trade_id")).desc()
    return (
        boundary.join(broadcast(endpoints), "symbol")
        .orderBy(endpoints_first, "lot", "trade_id")
        .limit(quota)
        .drop("ends")
    )


def _sample_round_robin(candidates: DataFrame, quota: int) -> DataFrame:
    """Sample trades round-robin, stratified by symbol and month."""
    row_number = F.row_number().over(
        Window.partitionBy("symbol", trunc("entry_ts", "month")).orderBy(
            "lot", "trade_id"
        )
    )
    ranked = candidates.withColumn("turn", row_number).filter(col("turn") <= quota)
    return ranked.orderBy("turn", "lot", "trade_id").limit(quota).drop("turn")


def draw_golden_sample(trades: DataFrame, plan: SamplePlan = SamplePlan()) -> DataFrame:
    """Sample distinct trades, setting ``picked_as`` to ``boundary`` or ``spread``.

    Sampling order comes from seeded hashes of IDs, so the result does not depend on input partitioning.
    """
    entries = trades.dropna(subset="entry_ts").select(
        "trade_id",
        normalise_symbol("symbol").alias("symbol"),
        "entry_ts",
        minute("entry_ts").isin(0, 55).alias("is_boundary"),
        xxhash64("trade_id", lit(plan.seed)).alias("lot"),
    )
    symbols = (
        entries.select("symbol")
        .distinct()
        .orderBy(xxhash64("symbol", lit(plan.seed)), "symbol")
    )
    candidates = checkpoint(
        entries.filter(
            col("symbol").isin([row.symbol for row in symbols.take(plan.n_symbols)])
        )
    )
    boundary = checkpoint(
        _sample_boundary_trades(candidates, round(plan.n_trades * plan.boundary_share))
    )
    remaining = candidates.join(broadcast(boundary), "trade_id", "left_anti")
    stratified = _sample_round_robin(remaining, plan.n_trades - boundary.count())
    tagged_boundary = boundary.selectExpr("*", "'boundary' AS picked_as")
    return tagged_boundary.unionByName(
        stratified.selectExpr("*", "'spread' AS picked_as")
    ).drop("lot")
