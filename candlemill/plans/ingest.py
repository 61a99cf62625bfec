"""Ingest bars into the data lake from raw CSV files and exchange API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, when

from candlemill.functions.expressions import aggregate_named
from candlemill.functions.numeric import null_to_zero
from candlemill.functions.times import Period
from candlemill.session import checkpoint, run_concurrently, spread
from candlemill.sources import api_pages, csv_bars
from candlemill.sources.bars import (
    BAR_SCHEMA,
    BAR_TYPES,
    RESEARCH_PERIOD,
    deduplicate_bars,
    read_lake,
)
from candlemill.sources.columns import add_missing_columns, cast_columns
from candlemill.sources.outputs import Run, read_appended_rows
from candlemill.sources.symbols import read_watch_list
from candlemill.sources.tables import read_settlements, read_table


def _conform_to_bar_schema(bars: DataFrame) -> DataFrame:
    return cast_columns(add_missing_columns(bars, BAR_TYPES), BAR_TYPES).select(
        *BAR_TYPES
    )


def convert_csv_bars(
    spark: SparkSession,
    landed: str,
    lake: str,
    symbols: str,
    period: Period = RESEARCH_PERIOD,
    older_lake: str = "",
) -> DataFrame:
    """Load the CSV files of watch list symbols into the lake and return one status row per symbol.

    A file that fails validation is rejected entirely. Symbols already in ``lake`` or ``older_lake`` are skipped,
    so a rerun only processes the remaining symbols.
    """
    lines = csv_bars.read_lines(spark, landed)
    existing_symbols = read_appended_rows(spark, lake, BAR_SCHEMA).select("symbol")
    if older_lake:
        existing_symbols = existing_symbols.union(
            read_lake(spark, older_lake).select("symbol")
        )
    requested_symbols = checkpoint(
        read_watch_list(spark, symbols)
        .join(csv_bars.symbol_files(lines), "symbol", "left")
        .join(
            existing_symbols.distinct().withColumn("stored", lit(True)),
            "symbol",
            "left",
        )
    )
    pending_files = requested_symbols.filter(col("stored").isNull()).select(
        "file_name", "symbol"
    )
    parsed_df = checkpoint(
        csv_bars.parse_lines(lines).drop("line_text").join(pending_files, "file_name")
    )
    report = checkpoint(
        csv_bars.validate_files(
            requested_symbols, csv_bars.parse_headers(lines), parsed_df, period
        )
    )
    valid_df = parsed_df.filter(period.contains("ts")).join(
        report.filter("status = 'converted'"), "symbol", "left_semi"
    )
    with Run(spark, lake) as run:
        run.add_rows(
            _conform_to_bar_schema(valid_df.withColumnRenamed("line_no", "bar_id")),
            by=["symbol"],
            order=["ts", "bar_id"],
        )
        run.csv("_report", report)
    return report


def quarantine_csv_lines(spark: SparkSession, landed: str, out: str) -> DataFrame:
    """Parse raw CSV lines, writing valid ones to ``rows`` and invalid ones to ``quarantine``.

    Quarantined lines include their original text and the rejection reason.
    """
    parsed_df = checkpoint(csv_bars.parse_lines(csv_bars.read_lines(spark, landed)))
    is_valid = col("verdict") == "ok"
    rejected_df = parsed_df.filter(~is_valid).selectExpr(
        "file_name", "line_no", "verdict AS reason", "line_text"
    )
    with Run(spark, out) as run:
        run.tables(
            {
                "rows": parsed_df.filter(is_valid).drop("verdict", "line_text"),
                "quarantine": rejected_df,
            }
        )
    return parsed_df.drop("line_text")


def pages_to_bars(
    spark: SparkSession, pages: str, settlements: str, out: str
) -> DataFrame:
    """Write full bar histories from API responses as CSV partitioned by symbol, and report pages with no usable data."""
    pages_df = spread(read_table(spark, pages))

    def write_bars() -> DataFrame:
        bars = checkpoint(
            api_pages.build_bars_from_pages(
                pages_df, read_settlements(spark, settlements)
            )
        )
        run.csv("bars", bars, by=["symbol"], order=["ts"])
        return bars

    with Run(spark, out) as run:
        return run_concurrently(
            spark,
            [
                write_bars,
                lambda: run.csv("unusable_pages", api_pages.unusable_pages(pages_df)),
            ],
        )[0]


def start_store(spark: SparkSession, lake: str, store: str) -> None:
    """Initialise a bar store from the latest record of each bar in the lake. Use ``update_store`` to append to it."""
    with Run(spark, store) as run:
        existing_symbols = read_lake(spark, store).select("symbol").distinct()
        run.add_rows(
            _conform_to_bar_schema(
                deduplicate_bars(
                    read_lake(spark, lake).join(existing_symbols, "symbol", "left_anti")
                )
            )
        )


def update_store(spark: SparkSession, store: str, pages: str) -> DataFrame:
    """Incrementally load bars from API responses and return one summary row per symbol.

    Only bars newer than their symbol's high-water mark are appended. The mark is read from the store and the
    append is atomic, so reruns neither lose nor duplicate bars.
    """
    incoming_bars = api_pages.parse_entries(
        spread(read_table(spark, pages)), api_pages.KLINE
    )
    by_symbol = read_appended_rows(spark, store, BAR_SCHEMA).groupBy("symbol")
    watermarks = checkpoint(
        aggregate_named(by_symbol, last_saved_ts="max(ts)", n_stored="count(*)")
    )
    incremental_df = incoming_bars.join(watermarks, "symbol", "left").filter(
        "last_saved_ts IS NULL OR ts > last_saved_ts"
    )
    new_bars = checkpoint(
        _conform_to_bar_schema(incremental_df.withColumnRenamed("page_id", "bar_id"))
    )
    with Run(spark, store) as run:
        run.add_rows(new_bars)
    load_stats = aggregate_named(
        new_bars.groupBy("symbol"), n="count(*)", volume="sum(volume)", ts="max(ts)"
    )
    return watermarks.join(load_stats, "symbol", "full").select(
        "symbol",
        when(col("last_saved_ts").isNull(), "full")
        .otherwise("update")
        .alias("load_mode"),
        "last_saved_ts",
        null_to_zero("n_stored").alias("n_stored"),
        null_to_zero("n").alias("n_added"),
        null_to_zero("volume").alias("added_volume"),
        greatest("last_saved_ts", "ts").alias("last_ts"),
    )
