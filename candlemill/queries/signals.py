"""Queries for signal generation, gating and position sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlemill.market.benchmarks import macd_regime
from candlemill.plans import scans
from candlemill.queries.dataset import Dataset
from candlemill.sources.bars import HLC
from candlemill.sources.tables import read_predictions
from candlemill.trading import gates, long_entries, short_entries
from candlemill.trading.book import PositionSizing
from candlemill.trading.orders import ExitRule
from candlemill.trading.short_entries import ENTRY_RULES, ShortEntry


def boom_stall_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars where a boom-and-stall pattern ends in a breakdown or a bearish crossover."""
    entry_configs = [ShortEntry(entry_rule=rule) for rule in ENTRY_RULES]
    candidates = short_entries.candidates(
        Dataset(spark, data_dir).packed_bars([*HLC, "funding_rate"]), entry_configs
    )
    return candidates.drop("entry_tag", "stall_bars", "bar_no")


def breakout_retest_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-volume bars that retest the previous day's breakout level and hold above it."""
    return long_entries.find_candidates(Dataset(spark, data_dir).packed_bars())


def scan_short_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the listed symbols for short signals and read them back from the signal store."""
    return scans.scan_short(
        spark, *Dataset(spark, data_dir).job_paths("bars", "symbol_list")
    ).select(
        "symbol",
        "ts",
        "side",
        "pullback_type",
        "entry_rule",
        "entry",
        "atr",
        "break_level",
        "rs_pct",
        "funding_z",
    )


def scan_long_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the listed symbols for long signals and read them back from the signal store."""
    return scans.scan_long(
        spark, *Dataset(spark, data_dir).job_paths("bars", "symbol_list")
    ).select(
        "symbol",
        "ts",
        "side",
        "pullback_type",
        "break_len",
        "entry",
        "atr",
        "break_level",
        "rs_pct",
    )


def entry_variant_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate short signals for all 52 configurations of the three strategy families."""
    return scans.scan_families(
        spark, *Dataset(spark, data_dir).job_paths("bars", "symbol_list")
    ).select(
        "family",
        "boom_bars",
        "stall_bars",
        "boom_permille",
        "stall_max",
        "entry_rule",
        "funding_min_tenths",
        "symbol",
        "ts",
        "entry",
        "break_level",
    )


def signal_scope_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag signals since 2023 whose symbol has bars and assign them chronological sequence numbers."""
    scoped = scans.preflight(
        spark, *Dataset(spark, data_dir).job_paths("signals", "bars")
    )
    return scoped.select("signal_id", "symbol", "ts", "kept", "seq_no")


def regime_and_calendar_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each signal against the weekly trading schedule and the benchmark's MACD regime."""
    data = Dataset(spark, data_dir)
    signals = data.signals().select("signal_id", "ts")
    with_regime = signals.join(macd_regime(signals, data.bars()), "ts", "left")
    return with_regime.withColumn("reason", gates.MarketGates().reason()).drop("ts")


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each signal to its symbol's latest prediction, with a ten-minute tolerance."""
    with_predictions = scans.attach_predictions(
        spark, *Dataset(spark, data_dir).job_paths("signals", "predictions")
    )
    return with_predictions.select("signal_id", "pred_ts", "meta_p")


def signal_gate_and_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the probability gates and compute the position size for each signal."""
    data = Dataset(spark, data_dir)
    gated = gates.with_gates(
        gates.with_predictions(
            data.signals(), read_predictions(spark, data.path("predictions"))
        )
    )
    quantity = PositionSizing().quantity(
        col("entry"), ExitRule().sl_mult * col("atr"), col("size_mult")
    )
    return gated.select(
        "signal_id",
        "meta_p",
        "risk_on",
        "gate_all",
        "gate_scoped",
        "size_mult",
        quantity.alias("qty"),
    )
