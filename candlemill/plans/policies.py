"""Compare gating policies on a shared set of signals that is labelled only once."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, explode, when

from candlemill.functions.grids import create_parameter_df
from candlemill.functions.times import ALL_TIME, Period
from candlemill.operators.fingerprint import version_of
from candlemill.research.leaderboard import UtilityWeights, policy_measures
from candlemill.session import checkpoint, run_concurrently
from candlemill.sources.bars import HLC, packed_bars, read_lake
from candlemill.sources.outputs import (
    Run,
    read_finished_keys,
    read_from_all_runs,
    build_checkpoint_key,
)
from candlemill.sources.signals import read_signals
from candlemill.sources.symbols import with_bars_flag
from candlemill.sources.tables import read_predictions
from candlemill.trading.book import (
    MarketData,
    TradingRules,
    to_trade_store_schema,
    simulate_trades,
)
from candlemill.trading.gates import (
    ALL_POLICIES,
    PROBABILITY_THRESHOLD,
    Policy,
    with_gates,
    with_predictions,
)
from candlemill.trading.orders import ExitRule

log = logging.getLogger(__name__)

GATE_COLUMNS = (
    "risk_on",
    "gate_all",
    "gate_scoped",
    "size_mult",
    "bench_macd_hist_4h",
    "bench_macd_slope_4h",
)

Policies = Mapping[str, Policy]


def _label_gated_signals(gated_signals: DataFrame, lake: DataFrame) -> DataFrame:
    rules = TradingRules()
    exits = [ExitRule()]
    market = MarketData.of(packed_bars(lake, HLC))
    entries = market.enter(
        rules.strong(gated_signals), exits, rules.costs, GATE_COLUMNS
    )
    return checkpoint(market.label(entries, exits, GATE_COLUMNS))


def _backtest_policies(
    results_dir: str,
    labelled_df: DataFrame,
    policies: Policies,
    weights: UtilityWeights,
) -> None:
    matching_policy_keys = array_compact(
        array(*(when(policy.admits(), key) for key, policy in policies.items()))
    )
    trades = checkpoint(
        simulate_trades(
            labelled_df.withColumn("variant", explode(matching_policy_keys)),
            ["variant"],
        )
    )
    with Run(labelled_df.sparkSession, results_dir) as run:
        writes = [
            lambda: run.parquet(
                "trades",
                to_trade_store_schema(trades),
                by=["variant"],
                order=["trade_no"],
            ),
            lambda: run.parquet("measures", policy_measures(trades, weights)),
        ]
        run_concurrently(run.spark, writes)
        metrics_by_variant = {
            row.variant: row.asDict() for row in run.read("measures").collect()
        }
        for key, policy in policies.items():
            run.json(
                f"trades/variant={key}/_policy.json",
                {"settings": asdict(policy), "measures": metrics_by_variant.get(key)},
            )
        run.note["keys"] = list(policies)


def _backtest_isolating_failures(
    results_dir: str,
    labelled_df: DataFrame,
    policies: Policies,
    weights: UtilityWeights,
) -> dict[str, str]:
    """Backtest policies as one batch, bisecting on error to isolate failures. Return error messages by policy key."""
    try:
        _backtest_policies(results_dir, labelled_df, policies, weights)
        return {}
    except Exception as error:
        if len(policies) == 1:
            log.exception("policy %s failed", *policies)
            return dict.fromkeys(policies, str(error))
    first_batch, second_batch = (
        dict(list(policies.items())[offset::2]) for offset in (0, 1)
    )
    return _backtest_isolating_failures(
        results_dir, labelled_df, first_batch, weights
    ) | _backtest_isolating_failures(results_dir, labelled_df, second_batch, weights)


def sweep_policies(
    spark: SparkSession,
    signals: str,
    lake: str,
    predictions: str,
    out: str,
    run_name: str = "policies",
    period: Period = ALL_TIME,
    threshold: float = PROBABILITY_THRESHOLD,
    weights: UtilityWeights = UtilityWeights(),
    policies: Sequence[Policy] = ALL_POLICIES,
) -> DataFrame:
    """Compare gating policies by profit, tail loss and utility, writing the results to ``<out>/<run_name>``.

    A rerun on unchanged inputs skips completed policies. A failed policy is reported without stopping the others.
    """
    results_dir = f"{out}/{run_name}/results"
    raw_bars = read_lake(spark, lake)
    predictions_df = read_predictions(spark, predictions)
    signals_df = checkpoint(
        with_bars_flag(
            read_signals(spark, signals).filter(period.contains("ts")), raw_bars
        )
    )
    input_versions = run_concurrently(
        spark,
        [partial(version_of, df) for df in (signals_df, raw_bars, predictions_df)],
    )
    policies_by_key = {
        build_checkpoint_key(policy.tag, input_versions, threshold, weights): policy
        for policy in policies
    }

    finished_keys = read_finished_keys(spark, results_dir)
    failures = {}
    if pending := {
        key: policy
        for key, policy in policies_by_key.items()
        if key not in finished_keys
    }:
        gated_signals = with_gates(
            with_predictions(signals_df.filter("kept"), predictions_df), threshold
        )
        failures = _backtest_isolating_failures(
            results_dir, _label_gated_signals(gated_signals, raw_bars), pending, weights
        )
    if len(failures) == len(policies_by_key):
        raise RuntimeError(f"every policy failed: {failures}")

    params_df = create_parameter_df(
        spark,
        [{"variant": key, **asdict(policy)} for key, policy in policies_by_key.items()],
    )
    summary = params_df.join(
        read_from_all_runs(spark, results_dir, "measures"), "variant"
    ).drop("variant")
    with Run(spark, f"{out}/{run_name}") as run:
        run.csv("summary", summary)
        run.csv(
            "symbols_without_bars",
            signals_df.filter("NOT kept").groupBy("symbol").count(),
        )
        run.note["failures"] = failures
    return summary
