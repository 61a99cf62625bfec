"""Tests for the outputs of scans, backtests and parameter sweeps, and their reuse of stored results."""

from __future__ import annotations

import json

import pytest
from candlemill.operators.search import BarIndex
from candlemill.plans import (
    market_tables,
    reports,
    scans,
    sweeps,
)
from candlemill.plans.upkeep import BaselineMismatch
from candlemill.sources.bars import packed_bars
from candlemill.trading import orders
from candlemill.trading.orders import Costs, ExitRule
from candlemill.trading.short_entries import ShortEntry
from tests.frames import assert_same_rows, collect_to_pandas, rows_of
from tests.jobs.outputs import (
    read_csv_output,
    document,
    latest_run,
    list_visible_names,
    read_parquet_output,
    list_runs,
)


@pytest.fixture
def scanned(sample):
    return sample.path("bars"), sample.path("symbol_list")


def test_preflight_records_counts_and_strict_mode_reports_missing_symbols(
    spark, sample, out
):
    paths = sample.path("signals"), sample.path("bars"), out
    n_kept = collect_to_pandas(scans.preflight(spark, *paths)).kept.sum()
    assert list(read_parquet_output(out, "signals").seq_no) == list(
        range(1, n_kept + 1)
    )
    assert document(out, "scope.json")["n_kept"] == n_kept
    with pytest.raises(scans.MissingBarsError, match="GHOSTUSD"):
        scans.preflight(spark, *paths, strict=True)


def test_strict_preflight_reports_every_symbol_without_bars(spark, sample, out):
    columns = (
        "id AS signal_id",
        "concat('NO', id) AS symbol",
        "TIMESTAMP '2024-01-01' AS ts",
        "1D AS entry",
    )
    spark.range(160).selectExpr(*columns).write.parquet(f"{out}/signals")
    with pytest.raises(
        scans.MissingBarsError, match="160 symbols: .* and 60 more"
    ) as exc_info:
        scans.preflight(spark, f"{out}/signals", sample.path("bars"), out, strict=True)
    assert spark.read.parquet(
        str(exc_info.value).split()[-1]
    ).count() == 160 and not list_runs(out)


def test_sample_covers_all_four_daily_regimes(spark, sample, out):
    regimes_df = market_tables.build_regimes(spark, sample.path("bars"), out)
    assert rows_of(regimes_df.select("regime_code").dropna().distinct()) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def make_second_bar_entries(spark, prices, entry_prices, bar_seconds=300):
    """Return zero-cost long entries with an ATR of 1, and an index of flat, equal-volume bars."""
    ohlc_exprs = [
        f"double(array{prices}[id]) AS {name}"
        for name in ("open", "high", "low", "close")
    ]
    key_exprs = "id AS bar_id", "'A' AS symbol", f"timestamp({bar_seconds} * id) AS ts"
    index = BarIndex.of(
        packed_bars(
            spark.range(len(prices)).selectExpr(*key_exprs, *ohlc_exprs, "1D AS volume")
        )
    )
    signals_df = spark.range(len(entry_prices)).selectExpr(
        "id AS signal_id",
        "'A' AS symbol",
        f"timestamp({bar_seconds}) AS ts",
        "'long' AS side",
        "1D AS atr",
        f"double(array{entry_prices}[id]) AS entry",
        "99D AS break_level",
        "IF(id = 0, ts, NULL) AS break_ts",
    )
    return orders.enter(signals_df, index, Costs(0.0, 0.0)), index


def test_attach_predictions_reports_match_coverage(spark, sample, out):
    joined = collect_to_pandas(
        scans.attach_predictions(
            spark, sample.path("signals"), sample.path("predictions"), out
        )
    )
    assert document(out, "coverage.json") == {
        "n_signals": len(joined),
        "n_matched": joined.meta_p.count(),
    }


def test_sweep_reuses_stored_signals_and_completed_variants(spark, scanned, out):
    def run_sweep(*exit_rules):
        return collect_to_pandas(
            sweeps.sweep_short(
                spark, *scanned, out, entries=[ShortEntry()], exits=exit_rules
            )
        )

    first = run_sweep(ExitRule())
    second = run_sweep(ExitRule(), ExitRule(trail_mode="extreme"))
    assert len(list_runs(f"{out}/signals")) == 1
    (new_key,) = document(f"{out}/results")["keys"]
    assert list_visible_names(latest_run(f"{out}/results") / "trades") == {
        f"variant={new_key}"
    }
    assert new_key.startswith(
        "boom48x15_stall12x3_stall_break_sl2_tp8_hours72_take0.5at5_trail1extreme"
    )
    assert_same_rows(
        second[second.variant != new_key].drop(columns="board_rank"),
        first.drop(columns="board_rank"),
    )
    assert list(read_csv_output(out, "leaderboard").board_rank) == [1, 2]

    summary_df = reports.summarise_runs(
        spark, f"{out}/results/latest", f"{out}/summary"
    )
    assert rows_of(summary_df, "variant", "n_trades") == [
        (new_key, second.set_index("variant").n_trades[new_key])
    ]


def test_sweep_resumes_from_committed_batches_and_recomputes_on_new_bars(
    spark, scanned, out, monkeypatch
):
    bars_df = spark.read.parquet(scanned[0])
    original_commit = sweeps._commit_wave
    bars_df.where("ts < '2024-06-04'").write.parquet(f"{out}/lake")

    def commit_then_interrupt(output_dir, *args):
        original_commit(output_dir, *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sweeps, "_commit_wave", commit_then_interrupt)
        sweeps.sweep_long(spark, f"{out}/lake", scanned[1], out)
    committed = document(f"{out}/results")["keys"]
    resumed = collect_to_pandas(
        sweeps.sweep_long(spark, f"{out}/lake", scanned[1], out, n_waves=1)
    )
    assert len(committed) == 2 and sorted(
        committed + document(f"{out}/results")["keys"]
    ) == sorted(resumed.variant)
    assert len(list_runs(f"{out}/signals")) == 1

    bars_df.where("ts >= '2024-06-04'").write.parquet(f"{out}/lake", mode="append")
    recomputed = collect_to_pandas(
        sweeps.sweep_long(spark, f"{out}/lake", scanned[1], out, n_waves=1)
    )
    assert len(list_runs(f"{out}/signals")) == 2 and not set(recomputed.variant) & set(
        resumed.variant
    )


def test_exit_rule_rejects_unknown_modes():
    invalid_ranges = {"vwap_mode": "dynamic", "vwap_range": "x"}, {
        "vwap_mode": "static",
        "vwap_range": "hour",
    }
    for settings in (
        {"trail_mode": "sideways"},
        {"vwap_mode": "sideways"},
        {"vwap_anchor": "x"},
        *invalid_ranges,
    ):
        with pytest.raises(ValueError):
            ExitRule(**settings)
