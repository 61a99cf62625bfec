"""Run parameter sweeps over entry and exit configurations.

Configurations are backtested together, keyed by a ``variant`` column, and completed results are saved for reuse.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from itertools import product, starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from candlemill.functions.grids import create_parameter_df
from candlemill.functions.times import ALL_TIME, Period
from candlemill.plans.scans import Entry, Scan
from candlemill.research.leaderboard import ranked, variant_measures
from candlemill.session import checkpoint, run_concurrently
from candlemill.sources.bars import packed_bars, read_lake
from candlemill.sources.outputs import (
    Run,
    read_finished_keys,
    read_from_all_runs,
    build_checkpoint_key,
)
from candlemill.sources.signals import read_signals
from candlemill.trading.book import (
    EQUITY_COLUMNS,
    MarketData,
    TradingRules,
    to_trade_store_schema,
    required_signal_columns,
    simulate_trades,
)
from candlemill.trading.long_entries import LongEntry
from candlemill.trading.orders import TRAIL_MODES, VWAP_MODES, ExitRule
from candlemill.trading.short_entries import FAMILIES, ShortEntry

EXIT_GRID = tuple(starmap(ExitRule, product((2.0, 2.5), (8.0, 12.0), (72, 0))))
EXIT_STYLES = (
    ExitRule(),
    ExitRule(market_scaled=True),
    *(ExitRule(trail_mode=mode) for mode in TRAIL_MODES),
    *(ExitRule(vwap_mode=mode) for mode in VWAP_MODES),
)
# All variants are labelled together, then backtested and committed in this many batches.
WAVES = 4

EntryExitPairs = Mapping[str, tuple[Entry, ExitRule]]


def _write_variants(run: Run, labelled: DataFrame, rules: TradingRules) -> None:
    """Backtest each ``variant`` of the labelled signals, and write its trades, equity curve and metrics."""
    trades = checkpoint(simulate_trades(labelled, ["variant"], rules))
    writes = [
        lambda: run.parquet(
            "trades", to_trade_store_schema(trades), by=["variant"], order=["trade_no"]
        ),
        lambda: run.parquet(
            "equity",
            trades.select("variant", *EQUITY_COLUMNS),
            order=["variant", "trade_no"],
        ),
        lambda: run.parquet("measures", variant_measures(trades, rules.sizing.equity)),
    ]
    run_concurrently(run.spark, writes)


def _label_pairs(
    signals: DataFrame, market: MarketData, pairs: EntryExitPairs, rules: TradingRules
) -> DataFrame:
    """Label the signals for each entry/exit pair, identified by ``variant``.

    A signal bar shared by several entry configurations is labelled only once per exit rule.
    """
    variant_rows = [
        {"variant": key, "entry_tag": entry.tag, "exit_tag": rule.tag}
        for key, (entry, rule) in pairs.items()
    ]
    orders = signals.join(
        broadcast(create_parameter_df(signals.sparkSession, variant_rows)), "entry_tag"
    )
    exits = list(dict.fromkeys(rule for _, rule in pairs.values()))
    entries = market.enter(
        orders.select(*required_signal_columns(exits)).distinct(), exits, rules.costs
    )
    join_keys = ["symbol", "signal_id", "exit_tag"]
    return orders.select("variant", *join_keys).join(
        market.label(entries, exits), join_keys
    )


def _commit_wave(
    folder: str, labelled: DataFrame, keys: list[str], rules: TradingRules
) -> None:
    """Backtest a batch of variants and commit it as a separate run, so it survives a later interruption."""
    with Run(labelled.sparkSession, folder) as run:
        _write_variants(run, labelled.filter(col("variant").isin(keys)), rules)
        run.note["keys"] = keys


def _sweep(
    scan: Scan,
    out: str,
    entries: Sequence[Entry],
    exits: Sequence[ExitRule],
    rules: TradingRules,
    n_waves: int,
) -> DataFrame:
    spark, results_dir = scan.spark, f"{out}/results"
    pairs = {
        build_checkpoint_key(
            f"{entry.tag}_{rule.tag}", entry, scan.version, scan.filters, rules
        ): (entry, rule)
        for entry, rule in product(entries, exits)
    }
    finished_keys = read_finished_keys(spark, results_dir)
    if pending := [
        (key, pair) for key, pair in pairs.items() if key not in finished_keys
    ]:
        bars = scan.bars
        steps = [
            lambda: checkpoint(scan.stored_signals(entries, f"{out}/signals")),
            lambda: MarketData.of(bars),
        ]
        signals, market = run_concurrently(spark, steps)
        labelled = checkpoint(
            _label_pairs(rules.strong(signals), market, dict(pending), rules)
        )
        batches = (
            [key for key, _ in pending[offset::n_waves]] for offset in range(n_waves)
        )
        for keys in filter(None, batches):
            _commit_wave(results_dir, labelled, keys, rules)

    param_rows = [
        {"variant": key, **asdict(entry), **asdict(rule)}
        for key, (entry, rule) in pairs.items()
    ]
    measures = create_parameter_df(spark, param_rows).join(
        read_from_all_runs(spark, results_dir, "measures"), "variant"
    )
    with Run(spark, out) as run:
        return _write_leaderboard(run, measures)


def _write_leaderboard(run: Run, measures: DataFrame) -> DataFrame:
    leaderboard = checkpoint(ranked(measures))
    run.csv("leaderboard", leaderboard, order=["board_rank"])
    return leaderboard


def sweep_short(
    spark: SparkSession,
    lake: str,
    symbols: str,
    out: str,
    period: Period = ALL_TIME,
    entries: Sequence[ShortEntry] = FAMILIES["breakdown"],
    exits: Sequence[ExitRule] = EXIT_GRID,
    rules: TradingRules = TradingRules(),
    n_waves: int = WAVES,
) -> DataFrame:
    """Backtest and rank every combination of short entry configuration and exit rule.

    Results are committed in ``n_waves`` batches. A rerun reuses signals and completed batches if the bars are unchanged.
    """
    return _sweep(
        Scan(spark, lake, symbols, period), out, entries, exits, rules, n_waves
    )


def sweep_long(
    spark: SparkSession,
    lake: str,
    symbols: str,
    out: str,
    period: Period = ALL_TIME,
    entries: Sequence[LongEntry] = (LongEntry(),),
    exits: Sequence[ExitRule] = EXIT_GRID,
    rules: TradingRules = TradingRules(),
    n_waves: int = WAVES,
) -> DataFrame:
    """Backtest and rank every combination of long entry configuration and exit rule.

    Results are committed in ``n_waves`` batches. A rerun reuses signals and completed batches if the bars are unchanged.
    """
    return _sweep(
        Scan(spark, lake, symbols, period), out, entries, exits, rules, n_waves
    )


def sweep_exits(
    spark: SparkSession,
    signals: str,
    lake: str,
    out: str,
    exits: Sequence[ExitRule] = EXIT_STYLES,
    rules: TradingRules = TradingRules(),
) -> DataFrame:
    """Backtest and rank exit rules on a single signal store, using one rule of each style by default."""
    market = MarketData.of(packed_bars(read_lake(spark, lake)))
    entries = market.enter(
        rules.strong(read_signals(spark, signals)), exits, rules.costs
    )
    with Run(spark, out) as run:
        _write_variants(
            run,
            market.label(entries, exits).withColumnRenamed("exit_tag", "variant"),
            rules,
        )
        return _write_leaderboard(run, run.read("measures"))
