"""Read research tables from a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.series import Series
from candlemill.session import configure_session, scratch_folder
from candlemill.sources import tables
from candlemill.sources.bars import HLCV, clean_bars, packed_bars, read_lake
from candlemill.sources.signals import read_signals

TABLES = (
    "bars",
    "raw_csv_lines",
    "api_pages",
    "funding_settlements",
    "symbol_list",
    "instruments",
    "signals",
    "predictions",
    "trades",
    "oof_scores",
)


class Dataset:
    """Reader for a directory containing ``<name>.parquet`` for each of the ``TABLES`` that a query needs."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure_session(spark)
        self.folder = folder

    def path(self, table: str) -> str:
        """Return the path to a table."""
        return f"{self.folder}/{table}.parquet"

    def job_paths(self, *input_tables: str) -> list[str]:
        """Return the paths of a job's input tables, followed by a new output directory."""
        return [*map(self.path, input_tables), scratch_folder(self.spark, "out")]

    def lake(self) -> DataFrame:
        """Return all raw bars, including duplicates."""
        return read_lake(self.spark, self.path("bars"))

    def bars(self) -> DataFrame:
        """Return the latest record for each bar, dropping bars whose latest record is incomplete."""
        return clean_bars(self.lake())

    def packed_bars(self, columns: Sequence[str] = HLCV) -> Series:
        """Return the given columns of ``bars``, packed by symbol and day."""
        return packed_bars(self.lake(), columns)

    def signals(self) -> DataFrame:
        """Return the stored signals."""
        return read_signals(self.spark, self.path("signals"))

    def stored_trades(self) -> DataFrame:
        """Return all rows of the trade store, including duplicates."""
        return tables.read_trades(self.spark, self.path("trades"))

    def trades(self) -> DataFrame:
        """Return deduplicated trades."""
        return tables.distinct_trades(self.stored_trades())

    def closed_trades(self) -> DataFrame:
        """Return deduplicated trades with a valid exit timestamp."""
        return tables.closed_trades(self.stored_trades())

    def scores(self) -> DataFrame:
        """Return out-of-fold scores, deduplicated by trade."""
        return tables.read_scores(self.spark, self.path("oof_scores"))
