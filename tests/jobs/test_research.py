"""Tests for research steps and reports, run from CSV input and chained through their output files."""

from __future__ import annotations

import pandas as pd
import pytest

from candlemill.operators.blocks import BlockSplits
from candlemill.plans import backfills, reports
from candlemill.research.enrichment import FUNDING_COLUMNS
from candlemill.research.regime_codes import with_regime_codes
from candlemill.sources.columns import MissingColumnsError
from candlemill.sources.tables import ENTRY_QUALITY_FEATURES
from tests.frames import assert_same_rows, collect_to_pandas, rows_of
from tests.jobs.outputs import document, latest_run, read_parquet_output


@pytest.fixture(scope="module")
def trades_csv(sample_tables, tmp_path_factory):
    path = tmp_path_factory.mktemp("csv") / "trades.csv"
    sample_tables["trades"].rename(columns={"pnl_r": "pnl_R"}).to_csv(path, index=False)
    return str(path)


def test_funding_enrichment_preserves_other_columns_and_is_idempotent(
    spark, sample, out
):
    settlements_path = sample.path("funding_settlements")
    first_run = backfills.enrich_funding(
        spark, sample.path("trades"), settlements_path, out
    )
    assert document(out, "filled_cells.json")["funding_rate"] > 0
    assert_same_rows(
        collect_to_pandas(first_run.drop(*FUNDING_COLUMNS)),
        collect_to_pandas(sample.stored_trades().drop(*FUNDING_COLUMNS)),
    )

    second_run = backfills.enrich_funding(spark, f"{out}/latest", settlements_path, out)
    assert_same_rows(collect_to_pandas(second_run), collect_to_pandas(first_run))
    assert set(document(out, "filled_cells.json").values()) == {0}


def test_backfill_adds_missing_columns_but_requires_symbol_and_timestamp(
    spark, sample, out
):
    sample.trades().select("symbol", "entry_ts").write.parquet(f"{out}/bare")
    filled_df = backfills.fill_entry_quality(
        spark, f"{out}/bare", sample.path("bars"), out
    )
    assert filled_df.columns == ["symbol", "entry_ts", *ENTRY_QUALITY_FEATURES]
    with pytest.raises(MissingColumnsError, match="symbol"):
        backfills.backfill_context(
            spark, sample.path("oof_scores"), sample.path("bars"), out
        )


def test_robustness_report_supports_custom_variants_pnl_column_and_splits(
    spark, trades_csv, out
):
    splits = BlockSplits(n_blocks=8, n_test=2)
    report = reports.report_robustness(
        spark, trades_csv, out, "pnl", ["variant", "regime_up"], splits
    ).first()
    worst_splits = read_parquet_output(out, "worst_splits")
    all_splits = read_parquet_output(out, "splits")
    assert "|" in report.best_variant and report.n_splits == len(all_splits) <= 28
    assert list(worst_splits.test_sharpe) == sorted(all_splits.test_sharpe)[:5]


def test_trades_without_variants_are_reported_as_single_run(spark, tmp_path, out):
    trades = {
        "trade_id": [1, 2],
        "entry_ts": "2024-01-01",
        "exit_ts": ["2024-01-30", "2024-02-02"],
    }
    pd.DataFrame(trades).assign(
        pnl=[100, -55], pnl_r=[1, -0.5], regime_up=["t", "no"]
    ).to_csv(tmp_path / "trades.csv")
    metrics = reports.report_performance(spark, str(tmp_path / "trades.csv"), out)
    assert rows_of(metrics, "variant", "net_profit", "round(max_drawdown_pct, 6)") == [
        ("all", 45.0, 5.0)
    ]
    assert list(read_parquet_output(out, "daily_equity").cum_pnl_down) == [0, 0, 0, -55]

    reports.summarise_runs(spark, str(tmp_path / "trades.csv"), out)
    assert "profit_factor  2.0\n" in "".join(
        part.read_text() for part in latest_run(out).glob("summary/part-*")
    )


def test_scoring_falls_back_to_probability_and_regime_code_per_row(spark):
    rows = [
        (0, "BEAR", "HIGH_VOL", 0.9, 3),
        (1, "sideways", "UNKNOWN", 0.2, 3),
        (2, None, None, None, 1),
    ]
    schema = "id int, trend_regime_1d string, vol_regime_1d string, vol_prob_low_1d double, regime_code_1d int"
    research_df, scoring_df = (
        with_regime_codes(spark.createDataFrame(rows, schema), None, by_row)
        for by_row in (False, True)
    )
    assert rows_of(research_df, "id", "trend_code", "vol_code") == [
        (0, 0, 1),
        (1, None, None),
        (2, None, None),
    ]
    assert rows_of(scoring_df, "id", "trend_code", "vol_code") == [
        (0, 0, 1),
        (1, 1, 1),
        (2, 0, 0),
    ]
