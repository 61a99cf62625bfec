"""Read and write signal stores: a single Parquet file or a dataset partitioned by symbol."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from candlemill.functions.numeric import nullify_non_finite
from candlemill.session import configure_session
from candlemill.sources.columns import (
    FEATURE_ALIASES,
    SYMBOL_ALIASES,
    TIME_ALIASES,
    conform_to_schema,
    to_ddl,
    require_columns,
)
from candlemill.sources.outputs import Run, resolve_latest_path

SIGNAL_FEATURES = (
    "rs_pct",
    "atr_1h",
    "rsi_1h",
    "adx_1h",
    "vol_mult",
    "prior_1d_ret",
    "oi_z_7d",
    "funding_z_7d",
    "lead_vol_level",
    "lead_trend_slope",
    "bench_macd_hist_4h",
    "bench_macd_line_4h",
    "bench_macd_slope_4h",
)
SIGNAL_TYPES = {
    "signal_id": "bigint",
    "symbol": "string",
    "ts": "timestamp",
    "side": "string",
    **dict.fromkeys(("entry", "atr", "break_level"), "double"),
    "break_len": "int",
    **dict.fromkeys(("pullback_type", "entry_rule"), "string"),
    "vol_spike": "boolean",
    **dict.fromkeys(SIGNAL_FEATURES, "double"),
}
SIGNAL_SCHEMA = to_ddl(SIGNAL_TYPES)
SIGNAL_ALIASES = {
    **FEATURE_ALIASES,
    "symbol": SYMBOL_ALIASES,
    "ts": TIME_ALIASES,
    "bench_macd_hist_4h": ("bench_hist_4h",),
    "bench_macd_line_4h": ("bench_line_4h",),
    "bench_macd_slope_4h": ("bench_slope_4h",),
}


def read_symbol_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a store without normalizing it. ``symbol`` partition values stay strings even if they look numeric."""
    path = resolve_latest_path(configure_session(spark), path)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # A scan that finds no signals writes no data files, so there is no schema to infer.
        return spark.read.schema(SIGNAL_SCHEMA).parquet(path)
    if dict(df.dtypes).get("symbol", "string") in ("string", "binary"):
        return df
    fields = [
        StructField("symbol", StringType()) if field.name == "symbol" else field
        for field in df.schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def normalize_signals(signals: DataFrame) -> DataFrame:
    """Normalize column names and types, and replace non-finite values with null."""
    return nullify_non_finite(conform_to_schema(signals, SIGNAL_TYPES, SIGNAL_ALIASES))


def read_signals(spark: SparkSession, path: str) -> DataFrame:
    """Read and normalize signals. If there is no ``signal_id`` column, deduplicate and use a row hash as the ID."""
    signals = require_columns(
        normalize_signals(read_symbol_partitioned(spark, path)),
        ("symbol", "ts", "entry"),
        f"signals in {path}",
    )
    if "signal_id" in signals.columns:
        return signals
    return signals.distinct().withColumn("signal_id", xxhash64(*signals.columns))


def compact(signals: DataFrame, exact: Sequence[str] = ()) -> DataFrame:
    """Downcast doubles to float and booleans to tinyint for storage, except for the columns in ``exact``."""
    downcasts = {"double": "float", "boolean": "tinyint"}
    return signals.selectExpr(
        *(
            (
                f"CAST(`{name}` AS {downcasts[dtype]}) AS `{name}`"
                if dtype in downcasts and name not in exact
                else f"`{name}`"
            )
            for name, dtype in signals.dtypes
        )
    )


def write_signals(run: Run, signals: DataFrame) -> DataFrame:
    """Write the run's ``signals`` table, partitioned by symbol and sorted by time, and read it back."""
    sort_cols = [name for name in ("ts", "signal_id") if name in signals.columns]
    return run.table("signals", signals, by=["symbol"], order=sort_cols)


def union_with_schema_merge(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union signal DataFrames with differing column names or types, filling missing columns with null."""
    conformed_dfs = (
        compact(conform_to_schema(df, SIGNAL_TYPES, SIGNAL_ALIASES)) for df in dfs
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        conformed_dfs,
    )
