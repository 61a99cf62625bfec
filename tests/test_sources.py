"""Tests for reading the supported input formats and for keeping outputs intact when a run fails."""

from __future__ import annotations

from datetime import date, datetime

import pandas as pd
import pytest

from candlemill.functions.times import Period
from candlemill.sources.bars import load_bars, read_lake
from candlemill.sources.columns import MissingColumnsError, find_non_snake_case_names
from candlemill.sources.outputs import Run, read_appended_rows
from candlemill.sources.signals import read_signals
from candlemill.sources.symbols import (
    filter_listed_symbols,
    read_watch_list,
    reconcile_symbols,
)
from candlemill.sources.tables import (
    read_daily_regimes,
    read_predictions,
    read_table,
    read_trades,
    with_pnl_columns,
)
from tests.frames import rows_of

TIMES = pd.date_range("2024-03-01 10:00", periods=3, freq="5min", tz="UTC")
VALUES = {"open": 1.0, "high": 2.0, "low": 0.5, "close": 1.5, "volume": 10.0}


@pytest.mark.parametrize(
    ("name", "times"),
    [
        ("timestamp", TIMES),
        ("time", TIMES.tz_convert("Asia/Tokyo").astype(str)),
        ("date", TIMES.strftime("%d/%m/%Y %H:%M")),
        ("t", TIMES.asi8 // 10**9),
        ("openTime", TIMES.asi8 // 10**6),
        ("open_time", (TIMES.asi8 // 10**3).astype(str)),
    ],
)
def test_read_lake_normalizes_timestamp_column_in_per_symbol_files(
    spark, tmp_path, name, times
):
    pd.DataFrame({name: times, **VALUES}).to_parquet(tmp_path / "AAAUSD.parquet")
    expected = [("AAAUSD", ts) for ts in TIMES.tz_localize(None)]
    assert rows_of(read_lake(spark, str(tmp_path)), "symbol", "ts") == expected


def test_read_lake_raises_on_missing_timestamp_and_price_columns(spark, tmp_path):
    pd.DataFrame([VALUES]).drop(columns="low").to_parquet(tmp_path / "AAAUSD.parquet")
    with pytest.raises(MissingColumnsError, match="ts, low"):
        read_lake(spark, str(tmp_path))


def test_load_bars_filters_period_selects_columns_and_drops_incomplete_bar(
    spark, tmp_path
):
    pd.DataFrame({"ts": TIMES, **VALUES}).to_parquet(tmp_path / "AAAUSD.parquet")
    bars = load_bars(
        read_lake(spark, str(tmp_path)), Period("2024-03-01T10:05"), ["close"]
    )
    assert rows_of(bars) == [("AAAUSD", datetime(2024, 3, 1, 10, 5), 1.5)]


def test_load_bars_pushes_down_period_filter_and_prunes_columns(sample, capsys):
    load_bars(
        sample.lake(), Period("2024-03-01"), ["close"], drop_forming=False
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(ts," in plan and "turnover" not in plan


def test_empty_watch_list_allows_all_symbols(spark, sample, tmp_path):
    (tmp_path / "symbols.txt").write_text("# nothing yet\n\n")
    watch_list = read_watch_list(spark, str(tmp_path / "symbols.txt"))
    assert set(rows_of(reconcile_symbols(watch_list, sample.lake()), "status")) == {
        ("usable",)
    }
    assert (
        filter_listed_symbols(sample.lake(), watch_list).count()
        == sample.lake().count()
    )


def test_csv_trades_get_normalized_schema_and_pnl_columns(spark, tmp_path):
    (tmp_path / "trades.csv").write_text(
        "trade_id,Symbol,side,entry,exit,sl,qty,regime_up,WIN\n"
        "1,A,long,10,12,9,3,yes,1.0\n"
        "2,A,SHORT,10,12,12,3,f,\n"
        "3,A,,10,n/a,10,3,1,0\n"
    )
    trades = with_pnl_columns(read_trades(spark, str(tmp_path)))
    assert rows_of(
        trades, "trade_id", "symbol", "pnl", "pnl_r", "regime_up", "win"
    ) == [
        (1, "A", 6.0, 2.0, True, 1),
        (2, "A", -6.0, -1.0, False, None),
        (3, "A", None, None, True, 0),
    ]


def test_read_predictions_resolves_aliased_and_duplicate_columns(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        "entry_ts,ticker,y_proba,ticker\n2024-03-01T10:00:00Z,A,0.7,B\n"
    )
    assert rows_of(read_predictions(spark, str(tmp_path / "feed.csv"))) == [
        ("A", datetime(2024, 3, 1, 10), 0.7)
    ]


def test_read_daily_regimes_keeps_latest_row_per_day(spark, tmp_path):
    (tmp_path / "regimes.csv").write_text(
        "Date,Trend_Regime_1d\n2024-03-01 09:00:00,BEAR\n2024-03-01 23:00:00,BULL\n"
    )
    regimes = read_daily_regimes(spark, str(tmp_path / "regimes.csv"), "any")
    assert rows_of(regimes, "bar_day", "trend_regime", "regime_code") == [
        (date(2024, 3, 1), "BULL", None)
    ]


def test_symbol_partition_value_preserves_leading_zeros(spark, sample, out):
    sample.signals().where("symbol = '007'").write.partitionBy("symbol").parquet(out)
    assert set(rows_of(read_signals(spark, out), "symbol")) == {("007",)}


def test_detects_non_snake_case_names():
    assert find_non_snake_case_names(["pnl_r", "pnl_R", "rs pct", "s1"]) == [
        "pnl_R",
        "rs pct",
    ]


def test_failed_run_output_is_not_visible_to_readers(spark, out):
    def write_outputs(n_rows, before_commit=lambda: None):
        with Run(spark, f"{out}/replaced") as overwrite_run, Run(
            spark, f"{out}/growing"
        ) as append_run:
            overwrite_run.parquet("numbers", spark.range(n_rows))
            append_run.add_rows(spark.range(n_rows))
            before_commit()

    write_outputs(1)
    with pytest.raises(ZeroDivisionError):
        write_outputs(5, before_commit=lambda: 1 / 0)
    assert rows_of(read_table(spark, f"{out}/replaced/latest/numbers")) == [(0,)]
    assert rows_of(read_appended_rows(spark, f"{out}/growing", "id long")) == [(0,)]
