"""Backfill jobs that copy a CSV or Parquet trade store, filling missing features and leaving other values unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from candlemill.market.benchmarks import Benchmarks
from candlemill.research import enrichment
from candlemill.sources.bars import HLCV, packed_bars, read_lake
from candlemill.sources.outputs import Run
from candlemill.sources.tables import (
    ENTRY_QUALITY_FEATURES,
    read_settlements,
    read_trades,
)

REQUIRED_COLUMNS = ("symbol", "entry_ts")


def _write(
    out: str, trades_df: DataFrame, enriched_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    with Run(trades_df.sparkSession, out) as run:
        output_df = run.table("trades", enriched_df)
        run.json(
            "filled_cells.json",
            enrichment.count_filled_cells(trades_df, output_df, columns),
        )
    return output_df


def enrich_funding(
    spark: SparkSession,
    trades: str,
    settlements: str,
    out: str,
    benchmarks: Benchmarks = Benchmarks(),
) -> DataFrame:
    """Fill missing funding features from settlements, and report how many cells were filled."""
    trades_df = read_trades(spark, trades, REQUIRED_COLUMNS)
    enriched_df = enrichment.with_funding(
        trades_df, read_settlements(spark, settlements), benchmarks
    )
    return _write(out, trades_df, enriched_df, enrichment.FUNDING_COLUMNS)


def backfill_context(
    spark: SparkSession,
    trades: str,
    lake: str,
    out: str,
    benchmarks: Benchmarks = Benchmarks(),
) -> DataFrame:
    """Fill missing benchmark and leverage features from the lake, and report how many cells were filled."""
    trades_df = read_trades(spark, trades, REQUIRED_COLUMNS)
    bars = packed_bars(read_lake(spark, lake), [*HLCV, "open_interest"])
    return _write(
        out,
        trades_df,
        enrichment.with_context(trades_df, bars, benchmarks),
        enrichment.CONTEXT_COLUMNS,
    )


def fill_entry_quality(
    spark: SparkSession, trades: str, lake: str, out: str
) -> DataFrame:
    """Fill missing entry-quality features from the lake, and report how many cells were filled."""
    trades_df = read_trades(spark, trades, REQUIRED_COLUMNS)
    enriched_df = enrichment.with_entry_quality(
        trades_df, packed_bars(read_lake(spark, lake))
    )
    return _write(out, trades_df, enriched_df, ENTRY_QUALITY_FEATURES)
