"""Tests for bar ingestion and data lake maintenance."""

from __future__ import annotations

import pandas as pd
import pyarrow.parquet as pq
import pytest

from candlemill.plans import ingest, upkeep
from candlemill.sources.bars import read_lake
from tests import sample_data
from tests.frames import assert_same_rows, collect_to_pandas, rows_of
from tests.jobs.outputs import (
    read_csv_output,
    latest_run,
    list_visible_names,
    read_parquet_output,
    list_runs,
)


@pytest.fixture
def landed(tmp_path):
    folder = tmp_path / "landed"
    folder.mkdir()
    for name, lines in sample_data.CSV_FILES.items():
        (folder / name).write_bytes("\n".join(lines).encode())
    return folder


def test_csv_conversion_skips_converted_files_and_rejects_invalid_files(
    spark, sample, landed, out
):
    def convert():
        report = ingest.convert_csv_bars(
            spark, str(landed), out, sample.path("symbol_list")
        )
        return dict(rows_of(report, "symbol", "status"))

    first_run = convert()
    assert (first_run["GOODUSD"], first_run["ZEROUSD"], first_run["SHORTUSD"]) == (
        "converted",
        "bad_close",
        "missing_columns",
    )
    assert list_visible_names(latest_run(out)) == {
        "symbol=AAAUSD",
        "symbol=GOODUSD",
        "symbol=MIXEDUSD",
    }
    written = read_parquet_output(out, "symbol=GOODUSD")
    assert written.ts.is_monotonic_increasing and written.close.dtype == "float32"

    (landed / "ZEROUSD.csv").write_text(
        f"{sample_data.HEADER}\n2024-01-02 10:00:00,1,1,1,1,1,1\n"
    )
    second_run = convert()
    assert (second_run["GOODUSD"], second_run["ZEROUSD"]) == ("skipped", "converted")
    counts = rows_of(read_lake(spark, out).groupBy("symbol").count())
    assert counts == [("AAAUSD", 1), ("GOODUSD", 3), ("MIXEDUSD", 3), ("ZEROUSD", 1)]


def test_csv_folder_parsing_and_quarantine_match_reference_sql(
    spark, sample_tables, landed, out
):
    parsed_df = collect_to_pandas(ingest.quarantine_csv_lines(spark, str(landed), out))
    assert_same_rows(parsed_df, sample_tables.sql("csv_row_quarantine"))
    quarantine_df = read_parquet_output(out, "quarantine")
    assert (
        len(read_parquet_output(out, "rows"))
        == (parsed_df.verdict == "ok").sum()
        == len(parsed_df) - len(quarantine_df)
    )
    assert (
        quarantine_df.set_index("line_text").reason["31/02/2024 10:00,1,1,1,1,1,1"]
        == "bad_time"
    )


def test_api_pages_are_written_as_csv_per_symbol_and_invalid_pages_are_reported(
    spark, sample, out
):
    ingest.pages_to_bars(
        spark, sample.path("api_pages"), sample.path("funding_settlements"), out
    )
    assert read_csv_output(out, "bars/symbol=AAAUSD").ts.is_monotonic_increasing
    problems = read_csv_output(out, "unusable_pages").set_index("page_id").problem
    assert problems.to_dict() == {3: "refused", 4: "unreadable", 5: "unreadable"}


def test_update_recovers_from_interruption_and_is_idempotent(spark, sample, out):
    def run_update():
        return collect_to_pandas(
            ingest.update_store(spark, out, sample.path("api_pages"))
        ).n_added.sum()

    ingest.start_store(spark, sample.path("bars"), out)
    n_added = run_update()
    # Remove the completion marker to simulate an update interrupted just before it finished.
    (latest_run(out) / "_FINISHED.json").unlink()
    assert (run_update(), run_update()) == (n_added, 0) and n_added > 0
    assert (
        not collect_to_pandas(read_lake(spark, out)).duplicated(["symbol", "ts"]).any()
    )


def test_slice_matches_manifest(spark, sample, out):
    upkeep.slice_lake(
        spark,
        sample.path("bars"),
        out,
        "2024-06-01",
        "2024-06-02",
        ["007", "ONEBARUSD"],
    )
    manifest = pd.concat(
        pd.read_json(part, lines=True, dtype=False)
        for part in latest_run(out).glob("manifest/part-*")
    )
    written = pq.read_table(latest_run(out) / "bars/symbol=007")
    assert dict(zip(manifest.symbol, manifest.n_rows, strict=True)) == {
        "007": written.num_rows,
        "ONEBARUSD": 0,
    }
    assert written.column_names[0] == "ts"


def test_slice_requires_end_after_start(spark, sample, out):
    with pytest.raises(ValueError, match="must be after"):
        upkeep.slice_lake(spark, sample.path("bars"), out, "2024-06-01", "2024-06-01")
    assert not list_runs(out)


def test_baseline_check_reports_mismatched_tables(spark, sample, out):
    tables = {name: sample.path(name) for name in ("signals", "trades")}
    upkeep.pin_baseline(spark, tables, out)
    assert collect_to_pandas(upkeep.check_baseline(spark, tables, out)).matches.all()
    with pytest.raises(
        upkeep.BaselineMismatch, match=r"baseline: trades \(now \d+ rows\)$"
    ):
        upkeep.check_baseline(
            spark, tables | {"trades": sample.path("oof_scores")}, out
        )


def test_repair_resolves_schema_conflicts_without_modifying_source(
    spark, tmp_path, out
):
    store = tmp_path / "store"
    ts = pd.Timestamp("2024-01-01", tz="UTC")
    store.mkdir()
    current_row = {
        "signal_id": 1,
        "symbol": "007",
        "ts": ts,
        "entry": 0.5,
        "vol_spike": True,
    }
    legacy_row = {
        "signal_id": 2,
        "symbol": b"abc",
        "timestamp": ts,
        "entry": 2,
        "vol_spike": 0,
        "note": "kept",
    }
    pd.DataFrame([current_row]).astype({"symbol": "category"}).to_parquet(
        store / "newer.parquet"
    )
    pd.DataFrame([legacy_row]).to_parquet(store / "older.parquet")
    original_contents = {file: file.read_bytes() for file in store.iterdir()}

    repaired_df = upkeep.repair_signal_store(spark, str(store), out)
    columns = ("symbol", "year(ts)", "entry", "vol_spike", "note")
    assert rows_of(repaired_df, *columns) == [
        ("007", 2024, 0.5, 1, None),
        ("abc", 2024, 2.0, 0, "kept"),
    ]
    assert list_visible_names(latest_run(out) / "signals") == {
        "symbol=007",
        "symbol=abc",
    }
    assert {file: file.read_bytes() for file in store.iterdir()} == original_contents
