"""Parquet and CSV readers for trades, model scores, prediction feeds and funding settlements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, to_date, try_divide

from candlemill.functions.numeric import nullify_non_finite, to_flag
from candlemill.operators.dedupe import keep_last
from candlemill.session import configure_session
from candlemill.sources import files
from candlemill.sources.columns import (
    FEATURE_ALIASES,
    SYMBOL_ALIASES,
    TIME_ALIASES,
    conform_to_schema,
    require_columns,
    add_missing_columns,
)
from candlemill.sources.outputs import CSV_OPTIONS, resolve_latest_path

PRICE_FEATURES = ("rs_pct", "atr_pct", "rsi_1h", "adx_1h", "vol_mult", "break_dist_atr")
ENTRY_QUALITY_FEATURES = (
    "days_since_prev_break",
    "consolidation_range_atr",
    "prior_1d_ret",
    "rv_3d",
)
OPEN_INTEREST_FEATURES = ("oi_pct_1d", "oi_z_7d", "est_leverage", "crowded_long")
FUNDING_FEATURES = (
    "funding_rate",
    "funding_z_7d",
    "funding_rollsum_3d",
    "funding_oi_div",
)
LEAD_FEATURES = ("lead_funding_rate", "lead_vol_level", "lead_trend_slope")
BENCH_FEATURES = (
    "bench_funding_rate",
    "bench_vol_level",
    "bench_trend_slope",
    "bench_macd_hist_4h",
)
MARKET_FEATURES = (
    *OPEN_INTEREST_FEATURES,
    *FUNDING_FEATURES,
    *LEAD_FEATURES,
    *BENCH_FEATURES,
)
TRADE_FEATURES = (*PRICE_FEATURES, *ENTRY_QUALITY_FEATURES, *MARKET_FEATURES)

# Trade identifiers, prices and outcomes. To avoid data leakage, never use these as model features.
TRADE_RECORD_TYPES = {
    "trade_id": "bigint",
    **dict.fromkeys(("variant", "symbol", "side", "exit_reason"), "string"),
    **dict.fromkeys(("entry_ts", "exit_ts"), "timestamp"),
    **dict.fromkeys(
        ("entry", "exit_price", "qty", "sl", "tp", "atr_at_entry"), "double"
    ),
    **dict.fromkeys(("fees", "pnl", "pnl_r", "mae_over_atr", "mfe_over_atr"), "double"),
    **dict.fromkeys(("win", "exit_final"), "int"),
}
# Backtest bookkeeping columns, which must also be excluded from model features.
BOOKKEEPING_COLUMNS = (
    "signal_id",
    "trade_no",
    "exit_tag",
    "direction",
    "sl_mult",
    "risk",
    "equity",
)
TRADE_TYPES = {
    **TRADE_RECORD_TYPES,
    **dict.fromkeys(
        ("pullback_type", "entry_rule", "trend_regime_1d", "vol_regime_1d"), "string"
    ),
    **dict.fromkeys(
        ("break_len", "markov_state_4h", "regime_code_1d", "crowd_side"), "int"
    ),
    "regime_up": "boolean",
    **dict.fromkeys(TRADE_FEATURES, "double"),
}
TRADE_ALIASES = {
    **FEATURE_ALIASES,
    "symbol": SYMBOL_ALIASES,
    "entry": ("entry_price",),
    "exit_price": ("exit",),
    "pnl_r": ("r", "ret"),
}
SCORE_TYPES = {
    "trade_id": "bigint",
    "entry_ts": "timestamp",
    "target": "int",
    "pnl_r": "double",
    "risk_on": "int",
}
PREDICTION_TYPES = {"symbol": "string", "ts": "timestamp", "meta_p": "double"}
PREDICTION_ALIASES = {
    "symbol": SYMBOL_ALIASES,
    "ts": ("entry_ts", *TIME_ALIASES),
    "meta_p": ("p_cal", "y_proba", "proba", "probability", "prob", "p"),
}
SETTLEMENT_TYPES = {
    "settlement_id": "bigint",
    "symbol": "string",
    "funding_ts": "timestamp",
    "funding_rate": "double",
}
DAILY_REGIME_COLUMNS = {
    **dict.fromkeys(("trend_regime", "vol_regime"), "string"),
    "regime_code": "int",
    "vol_prob_low": "double",
}
# Trade files to look for in a results directory, in priority order (most processed first).
TRADE_FILES = ("trades.clean.csv", "trades.parquet", "trades.csv", "trades")

# -1 for short (case-insensitive), otherwise 1. A null side defaults to long.
DIRECTION_EXPR = "IF(lower(side) = 'short', -1, 1)"
# Trade stores use a 1970 timestamp as a sentinel for unrecorded exits.
HAS_EXIT_TIME = "exit_ts >= TIMESTAMP '2001-01-01 00:00:00Z'"


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV, keeping the first of any columns with duplicate names. By default Spark would rename them all."""
    df = spark.read.options(**CSV_OPTIONS).csv(path)
    header = list(spark.read.csv(path).first() or ())
    column_mapping = {df.columns[header.index(name)]: name for name in header if name}
    return df.select(
        *(col(f"`{column}`").alias(name) for column, name in column_mapping.items())
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, or CSV with a header and all columns as strings. Resolves ``<out>/latest/<name>`` paths."""
    path = resolve_latest_path(configure_session(spark), path)
    if path.lower().endswith((".csv", ".csv.gz")) or files.list_matching(
        spark, f"{path}/*.{{csv,csv.gz}}"
    ):
        return _read_csv(spark, path)
    return spark.read.parquet(path)


def read_trades(
    spark: SparkSession, path: str, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Read trades and normalize column names and types, without filtering rows or cleaning values.

    If ``path`` is a results directory, read the first entry of ``TRADE_FILES`` that exists in it.
    """
    path = resolve_latest_path(spark, path)
    path = (
        files.first_existing(spark, [f"{path}/{name}" for name in TRADE_FILES]) or path
    )
    return require_columns(
        conform_to_schema(read_table(spark, path), TRADE_TYPES, TRADE_ALIASES),
        required_cols,
        f"trades in {path}",
    )


def feature_columns(
    trades: DataFrame, dtypes: Sequence[str] = ("double", "float")
) -> list[str]:
    """Return the columns of the given types, excluding identifiers, prices, outcomes and bookkeeping columns."""
    return [
        name
        for name, dtype in trades.dtypes
        if dtype in dtypes and name not in (*TRADE_RECORD_TYPES, *BOOKKEEPING_COLUMNS)
    ]


def with_pnl_columns(trades: DataFrame) -> DataFrame:
    """Derive ``pnl`` and ``pnl_r`` from prices, stop loss and quantity if those columns are missing."""
    if "pnl" not in trades.columns:
        require_columns(trades, ("entry", "exit_price", "qty"), "trades without pnl")
        direction = expr(DIRECTION_EXPR if "side" in trades.columns else "1")
        trades = trades.withColumn(
            "pnl", direction * (col("exit_price") - col("entry")) * col("qty")
        )
    if "pnl_r" not in trades.columns:
        require_columns(trades, ("entry", "sl", "qty"), "trades without pnl_r")
        trades = trades.withColumn(
            "pnl_r", try_divide("pnl", F.abs(col("entry") - col("sl")) * col("qty"))
        )
    return trades


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """Deduplicate by ``trade_id``, or by all columns if it is absent. Rows sharing an ID are assumed identical."""
    return (
        trades.dropDuplicates(["trade_id"])
        if "trade_id" in trades.columns
        else trades.distinct()
    )


def distinct_trades(trades: DataFrame) -> DataFrame:
    """Deduplicate trades and replace non-finite values with null."""
    return nullify_non_finite(deduplicate_trades(trades))


def closed_trades(trades: DataFrame) -> DataFrame:
    """Return deduplicated trades that have a valid exit timestamp."""
    return distinct_trades(trades.filter(HAS_EXIT_TIME))


def join_on_trade_id(trades: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join a deduplicated lookup table on ``trade_id``; its columns replace trade columns of the same name.

    ``symbol``, ``entry_ts`` and ``exit_ts`` always come from ``trades``, so unmatched trades keep them.
    """
    lookup_df = distinct_trades(
        conform_to_schema(lookup_df, {"trade_id": "bigint"}, {}).drop(
            "symbol", "entry_ts", "exit_ts"
        )
    )
    return trades.drop(
        *(name for name in lookup_df.columns if name != "trade_id")
    ).join(lookup_df, "trade_id", "left")


def score_columns(scores: DataFrame) -> list[str]:
    """Return the names of the model probability columns (``p_<model>``)."""
    return [name for name in scores.columns if name.startswith("p_")]


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read deduplicated out-of-fold scores, with a binary ``target`` and one ``p_<model>`` column per model."""
    raw_df = read_table(spark, path)
    score_cols = score_columns(raw_df)
    scores = conform_to_schema(
        raw_df, SCORE_TYPES | dict.fromkeys(score_cols, "double"), {}
    )
    require_columns(
        scores,
        ("trade_id", "entry_ts", "pnl_r", "target", *(score_cols or ["p_<model>"])),
        f"scores in {path}",
    )
    risk_on = col("risk_on") if "risk_on" in scores.columns else lit(None).cast("int")
    return distinct_trades(scores).withColumns(
        {"target": to_flag(col("target") == 1), "risk_on": risk_on}
    )


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a feed of win probabilities, mapping column aliases to ``symbol``, ``ts`` and ``meta_p``."""
    feed = conform_to_schema(
        read_table(spark, path), PREDICTION_TYPES, PREDICTION_ALIASES
    )
    return nullify_non_finite(
        require_columns(feed, PREDICTION_TYPES, f"predictions in {path}").select(
            *PREDICTION_TYPES
        )
    )


def read_settlements(spark: SparkSession, path: str) -> DataFrame:
    """Read funding settlements without deduplicating them. ``settlement_id`` gives the arrival order."""
    settlements = conform_to_schema(
        read_table(spark, path),
        SETTLEMENT_TYPES,
        {"symbol": SYMBOL_ALIASES, "funding_ts": TIME_ALIASES},
    )
    return nullify_non_finite(
        require_columns(settlements, SETTLEMENT_TYPES, f"settlements in {path}").select(
            *SETTLEMENT_TYPES
        )
    )


def read_daily_regimes(spark: SparkSession, path: str, symbol: str) -> DataFrame:
    """Read the latest regime record for each ``bar_day``, filtered to ``symbol`` if the table has that column."""
    column_types = {"symbol": "string", "ts": "timestamp", **DAILY_REGIME_COLUMNS}
    aliases = {
        "ts": ("bar_day", "day", *TIME_ALIASES),
        **{name: (f"{name}_1d",) for name in DAILY_REGIME_COLUMNS},
    }
    regimes = require_columns(
        conform_to_schema(read_table(spark, path), column_types, aliases),
        ["ts"],
        f"regimes in {path}",
    )
    symbol_df = (
        regimes.filter(col("symbol") == symbol)
        if "symbol" in regimes.columns
        else regimes
    )
    daily_df = add_missing_columns(symbol_df, column_types).select(
        to_date("ts").alias("bar_day"), "ts", *DAILY_REGIME_COLUMNS
    )
    return keep_last(daily_df.dropna(subset="ts"), ["bar_day"], "ts").drop("ts")
