"""Ingestion and maintenance queries for the bar lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.plans import ingest, upkeep
from candlemill.queries.dataset import Dataset
from candlemill.sources import symbols
from candlemill.sources.bars import RESEARCH_PERIOD, load_bars
from candlemill.sources.health import lake_health
from candlemill.sources.tables import read_table


def csv_bars_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV bars and return file statistics and a status (converted, skipped or rejected) per watch list symbol."""
    landing_path, watch_list_path, existing_lake, target_lake = Dataset(
        spark, data_dir
    ).job_paths("raw_csv_lines", "symbol_list", "bars")
    return ingest.convert_csv_bars(
        spark, landing_path, target_lake, watch_list_path, older_lake=existing_lake
    )


def csv_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw CSV line and return it with its validation result."""
    return ingest.quarantine_csv_lines(
        spark, *Dataset(spark, data_dir).job_paths("raw_csv_lines")
    )


def api_pages_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars from exchange API responses, with open interest and the last settled funding rate."""
    return ingest.pages_to_bars(
        spark, *Dataset(spark, data_dir).job_paths("api_pages", "funding_settlements")
    )


def bars_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a store from the lake, incrementally load API responses, and return load statistics per symbol."""
    lake_path, pages_path, store_path = Dataset(spark, data_dir).job_paths(
        "bars", "api_pages"
    )
    ingest.start_store(spark, lake_path, store_path)
    return ingest.update_store(spark, store_path, pages_path)


def symbol_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the watch list with the symbols in the lake."""
    dataset = Dataset(spark, data_dir)
    return symbols.reconcile_symbols(
        symbols.read_watch_list(spark, dataset.path("symbol_list")), dataset.lake()
    )


def bars_load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed bars in the research period, deduplicated by symbol and timestamp."""
    return load_bars(Dataset(spark, data_dir).lake(), RESEARCH_PERIOD)


def lake_slice_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and checksums for the January to May 2024 slice used in regression tests."""
    return upkeep.slice_lake(
        spark, *Dataset(spark, data_dir).job_paths("bars"), "2024-01-01", "2024-06-01"
    )


def lake_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, bar intervals, gaps, and open interest and funding coverage per symbol."""
    return lake_health(Dataset(spark, data_dir).lake())


def instrument_launch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each traded symbol's launch time and any trades that predate it."""
    dataset = Dataset(spark, data_dir)
    return symbols.audit_launch_dates(
        read_table(spark, dataset.path("instruments")), dataset.trades()
    )
