"""Data quality checks for a trade store. All stored rows are counted, including duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    grouping_id,
    lit,
    map_from_arrays,
    try_divide,
)

from candlemill.functions.numeric import nullify_non_finite
from candlemill.functions.text import state_label
from candlemill.functions.times import month_key
from candlemill.sources import tables
from candlemill.sources.columns import add_missing_columns

CHECKS = {
    **{
        f"null_{name}": f"{name} IS NULL"
        for name in ("entry_ts", "exit_ts", "pnl", "pnl_r", "win")
    },
    "entry_ge_exit": "entry_ts >= exit_ts",
    **{
        f"nonpositive_{name}": f"{name} <= 0"
        for name in ("entry", "exit_price", "qty", "pnl_r")
    },
    "positive_pnl_r": "pnl_r > 0",
    "bad_exit_final": "exit_final IS NULL OR exit_final NOT IN (0, 1, 2)",
    **{f"exit_final_{code}": f"exit_final = {code}" for code in (0, 1, 2)},
    **{f"win_{code}": f"win = {code}" for code in (0, 1)},
    "win_mismatch": "(win = 1 AND pnl_r <= 0) OR (win = 0 AND pnl_r > 0)",
}
FEATURE_GROUPS = {
    "has_open_interest": tables.OPEN_INTEREST_FEATURES,
    "has_funding": tables.FUNDING_FEATURES,
    "has_lead": tables.LEAD_FEATURES,
    "has_bench": tables.BENCH_FEATURES,
}
ALL_GROUPS = "*"


def check_counts(trades: DataFrame) -> DataFrame:
    """Return the count and fraction of rows matching each of ``CHECKS``. Missing columns are treated as null."""
    counts = nullify_non_finite(
        add_missing_columns(trades, tables.TRADE_RECORD_TYPES)
    ).selectExpr(
        "count(*) AS n_all",
        *(f"count_if({condition}) AS {name}" for name, condition in CHECKS.items()),
    )
    return counts.unpivot("n_all", list(CHECKS), "check_name", "n_rows").select(
        "check_name", "n_rows", try_divide("n_rows", "n_all").alias("rate")
    )


def missingness(
    trades: DataFrame, detail_cols: Sequence[str] = tables.MARKET_FEATURES
) -> DataFrame:
    """Count missing values per column: overall, by symbol, by entry month and, for ``detail_cols``, by both.

    A single scan aggregates the trades by symbol and month, and all four grains are rolled up from those counts.
    """
    count_entries_sql = ", ".join(
        f"'{name}', count(`{name}`)" for name in trades.columns
    )
    non_null_counts = (
        nullify_non_finite(trades)
        .groupBy("symbol", state_label(month_key("entry_ts")).alias("entry_month"))
        .agg(
            count("*").alias("n_rows"),
            expr(f"map({count_entries_sql})").alias("present"),
        )
        .select(
            "symbol",
            "entry_month",
            "n_rows",
            explode("present").alias("column_name", "n_present"),
        )
    )
    grains = {
        "symbol_month": ["symbol", "entry_month"],
        "symbol": ["symbol"],
        "month": ["entry_month"],
        "all": [],
    }
    return (
        non_null_counts.groupingSets(
            [["column_name", *keys] for keys in grains.values()],
            "column_name",
            "symbol",
            "entry_month",
        )
        .agg(
            get(lit(list(grains)), grouping_id().cast("int")).alias("grain"),
            F.sum("n_rows").alias("n_rows"),
            F.sum(col("n_rows") - col("n_present")).alias("n_missing"),
        )
        .filter(
            (col("grain") != "symbol_month")
            | col("column_name").isin(list(detail_cols))
        )
        .fillna(ALL_GROUPS, ["symbol", "entry_month"])
        .select("grain", "symbol", "entry_month", "column_name", "n_rows", "n_missing")
        .withColumn("missing_rate", col("n_missing") / col("n_rows"))
    )


def column_coverage(trades: DataFrame, missing_stats: DataFrame) -> DataFrame:
    """Return each column's data type and non-null rate, given the output of ``missingness``."""
    names, dtypes = zip(*trades.dtypes, strict=True)
    dtype = map_from_arrays(lit(list(names)), lit(list(dtypes)))[col("column_name")]
    overall = missing_stats.filter(col("grain") == "all")
    return overall.select(
        "column_name",
        dtype.alias("data_type"),
        (1 - col("missing_rate")).alias("non_null_rate"),
    )


def rank_by_missing_rate(
    missing_stats: DataFrame, grain: str, limit: int = 50
) -> DataFrame:
    """Return the symbols or months with the highest feature missing rates, given the output of ``missingness``."""
    key = "symbol" if grain == "symbol" else "entry_month"
    features = missing_stats.filter(
        (col("grain") == grain) & col("column_name").isin(list(tables.TRADE_FEATURES))
    )
    rates = features.groupBy(key, "n_rows").agg(
        (F.sum("n_missing") / F.sum("n_rows")).alias("mean_missing_rate")
    )
    return rates.orderBy(desc("mean_missing_rate"), key).limit(limit)


def coverage_flags(trades: DataFrame) -> DataFrame:
    """Flag whether each row has at least one non-null feature in each of ``FEATURE_GROUPS``."""
    flags = [
        coalesce(*names).isNotNull().alias(flag)
        for flag, names in FEATURE_GROUPS.items()
    ]
    conformed = nullify_non_finite(add_missing_columns(trades, tables.TRADE_TYPES))
    return conformed.select("trade_id", "symbol", "entry_ts", *flags)
