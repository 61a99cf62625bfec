"""Queries for exit labels, backtests and parameter sweeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.market.frozen_regimes import FROZEN_AT, REGIME_CONTEXT
from candlemill.operators.search import BarIndex
from candlemill.plans import backtests, policies, studies, sweeps, upkeep
from candlemill.queries.dataset import Dataset
from candlemill.research.regime_codes import REGIME_SETS
from candlemill.research.sequence import WIN_RATES
from candlemill.session import checkpoint
from candlemill.sources.tables import DIRECTION_EXPR, ENTRY_QUALITY_FEATURES
from candlemill.trading import labels, locks, orders, trailing, vwap
from candlemill.trading.book import SIGNAL_COLUMNS, TradingRules
from candlemill.trading.gates import MarketGates
from candlemill.trading.orders import Costs, ExitRule

EXIT_COLUMNS = ("exit_ts", "exit_price", "exit_reason")
TRADE_COLUMNS = (
    "signal_id",
    "trade_no",
    "symbol",
    "entry_ts",
    "exit_ts",
    "entry_price",
    "exit_price",
    "exit_reason",
    "atr_at_entry",
    "qty",
    "pnl",
    "pnl_r",
    "equity",
)
LEADERBOARD_COLUMNS = (
    "int(round(10 * sl_mult)) AS sl_tenths",
    "int(tp_mult) AS tp_mult",
    "limit_hours",
    "n_trades",
    "win_rate",
    "profit_factor",
    "avg_r",
    "max_dd",
    "board_rank",
)


def _prepare_entries(
    data: Dataset, *columns: str, long_only: bool = False, costs: Costs = Costs()
) -> tuple[DataFrame, BarIndex]:
    """Match stored signals to their entry bars, keeping the extra ``columns``, and return them with the bar index."""
    index = BarIndex.of(data.packed_bars())
    signals = data.signals().select(*SIGNAL_COLUMNS, "atr", *columns)
    return (
        orders.enter(
            signals.filter(f"{DIRECTION_EXPR} > 0") if long_only else signals,
            index,
            costs,
        ),
        index,
    )


def label_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each signal with its first stop-loss, take-profit or time exit, its PnL after fees and its MAE/MFE."""
    entries, index = _prepare_entries(Dataset(spark, data_dir))
    labelled = labels.with_excursions(labels.first_touch(entries, index), index.bars)
    return labelled.select(
        "signal_id",
        "entry_ts",
        "entry_price",
        *EXIT_COLUMNS,
        "pnl_r",
        "mae_over_atr",
        "mfe_over_atr",
    )


def label_partial_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each signal per trailing-stop mode, closing half the position at the first take-profit level."""
    entries, index = _prepare_entries(Dataset(spark, data_dir))
    labelled = trailing.label(
        entries, index, [ExitRule(trail_mode="close"), ExitRule(trail_mode="extreme")]
    )
    return labelled.select("signal_id", "trail_mode", "tp1_ts", *EXIT_COLUMNS, "pnl_r")


def label_dynamic_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each signal using exit levels scaled by market state, a spread cost and no time limit."""
    entries, index = _prepare_entries(
        Dataset(spark, data_dir),
        *orders.MARKET_STATE_COLUMNS,
        costs=Costs(spread=0.001),
    )
    labelled = labels.first_touch(
        entries, index, [ExitRule(limit_hours=0, market_scaled=True)]
    )
    return labelled.select("signal_id", "sl_mult", "tp_mult", *EXIT_COLUMNS, "pnl_r")


def breakout_anchor_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bar where each long signal's breakout began and compute the VWAP anchored to it."""
    entries, index = _prepare_entries(
        Dataset(spark, data_dir), "break_level", long_only=True
    )
    return vwap.with_anchor(entries, index).select(
        "signal_id", "entry_ts", "anchor_ts", "vwap"
    )


def label_vwap_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each long signal per VWAP mode, with exit levels set around the anchored VWAP."""
    entries, index = _prepare_entries(
        Dataset(spark, data_dir), "break_level", long_only=True
    )
    labelled = vwap.label(
        entries, index, [ExitRule(vwap_mode=mode) for mode in orders.VWAP_MODES]
    )
    return labelled.select(
        "signal_id", "vwap_mode", "initial_stop", *EXIT_COLUMNS, "pnl_per_unit"
    )


def signal_lock_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each signal is traded under a limit of one open position per symbol, with any rejection reason."""
    data = Dataset(spark, data_dir)
    entries, index = _prepare_entries(data)
    entries = checkpoint(entries)
    labelled = labels.first_touch(entries, index).select(
        "signal_id", "symbol", "ts", "entry_ts", "exit_ts"
    )
    return locks.decisions(data.signals(), entries, checkpoint(locks.taken(labelled)))


def lock_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each symbol lock set by a trade and the signals it blocked."""
    return locks.timeline(signal_lock_decisions(spark, data_dir))


def signals_to_trades_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the stored signals and return the trades with running equity."""
    return backtests.trade_signals(
        spark, *Dataset(spark, data_dir).job_paths("signals", "bars")
    ).select(*TRADE_COLUMNS)


def trade_entry_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the stored signals and return each trade's market regime, entry quality and recent win rates."""
    trades = backtests.trade_signals(
        spark,
        *Dataset(spark, data_dir).job_paths("signals", "bars"),
        frozen_at=FROZEN_AT,
    )
    return trades.select(
        "signal_id",
        "trade_no",
        "symbol",
        "entry_ts",
        "pnl_r",
        *REGIME_CONTEXT,
        "break_dist_atr",
        "lead_vol_level",
        "lead_trend_slope",
        *ENTRY_QUALITY_FEATURES,
        "oi_pct_1d",
        "oi_z_7d",
        "funding_rate",
        "crowd_side",
        *WIN_RATES,
        "risk_on",
        *REGIME_SETS,
    )


def gated_trades_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest signals with a bullish benchmark MACD and a high win probability, sized by that probability."""
    signals_path, lake_path, predictions_path, output_dir = Dataset(
        spark, data_dir
    ).job_paths("signals", "bars", "predictions")
    rules = TradingRules(market_gates=MarketGates(week_pattern="", min_slope=None))
    return backtests.trade_signals(
        spark,
        signals_path,
        lake_path,
        output_dir,
        rules=rules,
        predictions=predictions_path,
    ).select(*TRADE_COLUMNS)


def scan_to_kpi_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for short entries, backtest them and return KPIs per symbol."""
    return backtests.run_study(
        spark, *Dataset(spark, data_dir).job_paths("bars", "symbol_list"), frozen_at=""
    )


def pinned_regression_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a wider stop-loss changes each side's study outputs against a pinned five-month baseline."""
    lake_path, symbols_path, output_dir = Dataset(spark, data_dir).job_paths(
        "bars", "symbol_list"
    )
    upkeep.slice_lake(
        spark, lake_path, f"{output_dir}/slice", "2024-01-01", "2024-06-01"
    )
    study_paths = (
        f"{output_dir}/slice/latest/bars",
        symbols_path,
        f"{output_dir}/baseline",
    )
    studies.pin_studies(spark, *study_paths)
    return studies.check_studies(
        spark,
        *study_paths,
        f"{output_dir}/current",
        exit_rule=ExitRule(sl_mult=2.5),
        strict=False,
    )


def short_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all combinations of 32 short entry configurations and 8 exit rules."""
    leaderboard = sweeps.sweep_short(
        spark, *Dataset(spark, data_dir).job_paths("bars", "symbol_list")
    )
    return leaderboard.selectExpr(
        "boom_bars",
        "stall_bars",
        "boom_permille",
        "stall_max",
        "entry_rule",
        *LEADERBOARD_COLUMNS,
    )


def long_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 8 exit rules on the long signals."""
    return sweeps.sweep_long(
        spark, *Dataset(spark, data_dir).job_paths("bars", "symbol_list")
    ).selectExpr(*LEADERBOARD_COLUMNS)


def exit_style_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank fixed, market-scaled, trailing and VWAP exits on the stored signals."""
    return sweeps.sweep_exits(
        spark, *Dataset(spark, data_dir).job_paths("signals", "bars")
    )


def policy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare twelve gating policies on the stored signals."""
    return policies.sweep_policies(
        spark, *Dataset(spark, data_dir).job_paths("signals", "bars", "predictions")
    )
