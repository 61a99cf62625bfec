"""Generate reports from a CSV or Parquet trade store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit

from candlemill.functions.aggregates import fraction_where
from candlemill.functions.text import state_label
from candlemill.operators.blocks import BlockSplits
from candlemill.research import overfitting, overview, performance, regime_codes
from candlemill.research.performance import KPI_GROUPS, REPORT_EQUITY
from candlemill.session import checkpoint, run_concurrently
from candlemill.sources.columns import (
    require_columns,
    add_missing_columns,
    cast_columns,
)
from candlemill.sources.outputs import Run
from candlemill.sources.tables import (
    closed_trades,
    distinct_trades,
    join_on_trade_id,
    read_scores,
    read_table,
    read_trades,
    with_pnl_columns,
)

N_WORST_SPLITS = 5


def _closed_trades_with_variant(
    trades: DataFrame, columns: Sequence[str] = ("variant",)
) -> DataFrame:
    """Return closed trades with ``columns`` concatenated into ``variant``, which is "all" if none of them exist."""
    parts = [state_label(name) for name in columns if name in trades.columns]
    return closed_trades(trades).withColumn(
        "variant", concat_ws("|", *parts) if parts else lit("all")
    )


def report_robustness(
    spark: SparkSession,
    trades: str,
    out: str,
    result: str = "pnl_r",
    variant_columns: Sequence[str] = ("variant",),
    splits: BlockSplits = BlockSplits(),
) -> DataFrame:
    """Test strategy variants for overfitting, writing a one-row summary and the worst-performing splits."""
    trades_df = read_trades(spark, trades, ["exit_ts"])
    trades_df = require_columns(
        trades_df if result in trades_df.columns else with_pnl_columns(trades_df),
        [result],
        f"trades in {trades}",
    )
    closed_df = _closed_trades_with_variant(
        cast_columns(trades_df, {result: "double"}), variant_columns
    )
    returns = overfitting.daily_returns(closed_df, result)
    with Run(spark, out) as run:
        steps = [
            lambda: run.table("deflated_sharpe", overfitting.deflated_sharpe(returns)),
            lambda: run.table(
                "splits", overfitting.overfitting_splits(returns, splits)
            ),
        ]
        sharpe_ratios, split_results = run_concurrently(spark, steps)
        report_tables = {
            "report": overfitting.summarise_robustness(
                closed_df, sharpe_ratios, split_results, result
            ),
            "worst_splits": split_results.orderBy("test_sharpe", "blocks").limit(
                N_WORST_SPLITS
            ),
        }
        return run.tables(report_tables)["report"]


def summarise_runs(spark: SparkSession, trades: str, out: str) -> DataFrame:
    """Write a plain-text summary of each run's expectancy, Sharpe ratio and drawdown."""
    trades_df = with_pnl_columns(
        read_trades(spark, trades, ["trade_id", "entry_ts", "exit_ts"])
    )
    summary = checkpoint(
        performance.run_summary(_closed_trades_with_variant(trades_df))
    )
    display_columns = {
        name: F.round(name, 4) if dtype == "double" else col(name)
        for name, dtype in summary.dtypes
    }
    lines = [
        concat(lit(f"{name:<15}"), state_label(value))
        for name, value in display_columns.items()
    ]
    with Run(spark, out) as run:
        summary.orderBy("variant").select(concat_ws("\n", *lines, lit(""))).write.text(
            run.path("summary")
        )
    return summary


def break_down_trades(
    spark: SparkSession, trades: str, out: str, by: Sequence[str] = KPI_GROUPS
) -> DataFrame:
    """Compute win rate, profit factor and typical returns grouped by the ``by`` columns present in the store."""
    trades_df = distinct_trades(with_pnl_columns(read_trades(spark, trades)))
    kpis = checkpoint(
        performance.group_kpis(
            trades_df, [name for name in by if name in trades_df.columns]
        )
    )
    with Run(spark, out) as run:
        run.csv("kpis", kpis)
    return kpis


def report_performance(
    spark: SparkSession, trades: str, out: str, initial_equity: float = REPORT_EQUITY
) -> DataFrame:
    """Write each run's summary metrics, daily equity curve and monthly PnL."""
    trades_df = add_missing_columns(
        read_trades(spark, trades, ["entry_ts", "exit_ts", "pnl"]),
        {"regime_up": "boolean"},
    )
    closed_df = checkpoint(
        _closed_trades_with_variant(trades_df).select(
            "variant", "exit_ts", "pnl", "regime_up"
        )
    )
    detail_tables = {
        "daily_equity": performance.daily_equity(closed_df, initial_equity),
        "monthly_pnl": performance.monthly_calendar(closed_df),
    }
    with Run(spark, out) as run:
        equity = run.tables(detail_tables)["daily_equity"]
        return run.table(
            "figures", performance.headline_figures(closed_df, equity, initial_equity)
        )


def report_overview(
    spark: SparkSession,
    trades: str,
    scores: str,
    out: str,
    regimes: str = "",
    model: str = "p_trees",
) -> DataFrame:
    """Report performance by market regime, strength and probability bucket, and list unscored trades.

    If no regime file is given, regimes are derived from the trades.
    """
    id_columns = ["trade_id", "symbol", "entry_ts"]
    optional_columns = {"rs_pct": "double", "win": "int", "exit_final": "int"}
    trades_df = add_missing_columns(
        distinct_trades(read_trades(spark, trades, [*id_columns, "pnl_r"])),
        optional_columns,
    )
    if regimes:
        trades_df = join_on_trade_id(
            trades_df,
            read_table(spark, regimes).selectExpr(
                "trade_id", "risk_on", "true AS has_regime"
            ),
        )
    else:
        trades_df = regime_codes.with_regime_codes(trades_df).withColumn(
            "has_regime", lit(True)
        )
    trades_df = trades_df.select(
        *id_columns, "pnl_r", "risk_on", "has_regime", *optional_columns
    )
    scored_df = checkpoint(
        overview.with_score(trades_df, read_scores(spark, scores), model)
    )

    unscored_df = scored_df.filter("coverage != 'SCORED'").selectExpr(
        *id_columns, "coverage AS reason"
    )
    match_rate_df = scored_df.agg(
        fraction_where(col("has_regime")).alias("regime_match_rate")
    )
    with Run(spark, out) as run:
        writes = [
            lambda: run.parquet("breakdowns", overview.summarise_by_segment(scored_df)),
            lambda: run.csv("unscored_trades", unscored_df),
            lambda: run.json("coverage.json", match_rate_df.first().asDict()),
        ]
        run_concurrently(spark, writes)
    return run.read("breakdowns")
