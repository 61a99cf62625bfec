"""Read and clean the 5-minute bar lake, which retains all records, including duplicates, corrections and late arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    timestamp_micros,
    unix_micros,
)

from candlemill.functions.numeric import nullify_non_finite
from candlemill.functions.times import ALL_TIME, BAR, DAY, MICROS, Period
from candlemill.operators.dedupe import keep_last
from candlemill.operators.series import Series, slab_index
from candlemill.session import configure_session, task_count
from candlemill.sources.columns import (
    SYMBOL_ALIASES,
    TIME_ALIASES,
    to_ddl,
    require_columns,
    add_missing_columns,
    cast_columns,
    standardise_column_names,
)
from candlemill.sources.outputs import (
    has_run_folders,
    read_appended_rows,
    resolve_latest_path,
)

HLC = ("high", "low", "close")
HLCV = (*HLC, "volume")
OHLCV = ("open", *HLCV)
POSITIONING = ("open_interest", "funding_rate")
FEATURE_INPUTS = (*HLCV, *POSITIONING)
VALUE_TYPES = {
    **dict.fromkeys(("open", "high", "low", "close"), "float"),
    **dict.fromkeys(("volume", "turnover", "open_interest"), "double"),
    "funding_rate": "float",
}
BAR_TYPES = {"bar_id": "bigint", "symbol": "string", "ts": "timestamp", **VALUE_TYPES}
BAR_SCHEMA = to_ddl(BAR_TYPES)
BAR_KEY = ("symbol", "ts")

RESEARCH_PERIOD = Period("2023-01-01", "2025-11-15")


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read all raw records in a lake with the ``BAR_TYPES`` columns. ``bar_id`` increases with arrival order.

    The lake may be one Parquet table, run directories written by this library, or one ``SYMBOL.parquet`` per symbol.
    Its time column may use any known alias and contain timestamps, strings or epoch values.
    """
    path = resolve_latest_path(configure_session(spark), path)
    if has_run_folders(spark, path):
        return read_appended_rows(spark, path, BAR_SCHEMA)
    raw_df = spark.read.parquet(path)
    aliases = dict.fromkeys(BAR_TYPES, ()) | {
        "ts": (*TIME_ALIASES, "__index_level_0__"),
        "symbol": SYMBOL_ALIASES,
    }
    renamed_df = standardise_column_names(raw_df, aliases)
    metadata_cols = {
        "symbol": regexp_replace("_metadata.file_name", r"\.parquet$", ""),
        "bar_id": col("_metadata.row_index"),
    }
    derived_cols = {
        name: value
        for name, value in metadata_cols.items()
        if name not in renamed_df.columns
    }
    lake = (
        standardise_column_names(raw_df.withColumns(derived_cols), aliases)
        if derived_cols
        else renamed_df
    )
    require_columns(lake, ("ts", *OHLCV), f"bars in {path}")
    double_types = {
        name: dtype
        for name, dtype in lake.dtypes
        if name in VALUE_TYPES and dtype == "double"
    }
    return add_missing_columns(
        cast_columns(lake, BAR_TYPES | double_types), VALUE_TYPES
    ).select(*BAR_TYPES)


def _deduplicate_partitioned_by_day(
    lake: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the latest record for each bar, partitioned by symbol and day (``slab``) into tasks of bounded size.

    Raw rows are shuffled without map-side aggregation, because partial aggregates are twice as wide and duplicates are rare.
    """
    raw_bars = lake.select(
        *BAR_KEY, "bar_id", *columns, slab_index("ts", DAY).alias("slab")
    )
    n_tasks = task_count(
        raw_bars, least=lake.sparkSession.sparkContext.defaultParallelism
    )
    return keep_last(
        raw_bars.repartition(n_tasks, "symbol", "slab"), [*BAR_KEY, "slab"], "bar_id"
    )


def deduplicate_bars(
    lake: DataFrame, columns: Sequence[str] = tuple(VALUE_TYPES)
) -> DataFrame:
    """Return the latest record for each symbol and timestamp. Nulls are not filled from earlier records."""
    return _deduplicate_partitioned_by_day(lake, columns).drop("slab")


def drop_incomplete_bars(bars: DataFrame) -> DataFrame:
    """Convert values to finite doubles or null, then drop bars with a missing price or volume."""
    return nullify_non_finite(bars).dropna(subset=list(OHLCV))


def clean_bars(lake: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return deduplicated, complete OHLCV bars with ``extra_cols``. This is the input to every indicator."""
    return drop_incomplete_bars(
        deduplicate_bars(lake, (*OHLCV, *extra_cols)).drop("bar_id")
    )


def packed_bars(lake: DataFrame, columns: Sequence[str] = HLCV) -> Series:
    """Clean bars as in ``clean_bars`` and pack ``columns`` by symbol and day for reuse across a job's steps."""
    bars = drop_incomplete_bars(
        _deduplicate_partitioned_by_day(lake, list(dict.fromkeys((*OHLCV, *columns))))
    )
    return Series.pack_in_place(
        bars.select(*BAR_KEY, "slab", *columns), ["symbol"], DAY
    )


def load_bars(
    lake: DataFrame,
    period: Period = ALL_TIME,
    columns: Sequence[str] = tuple(VALUE_TYPES),
    drop_forming: bool = True,
) -> DataFrame:
    """Return the latest record for each bar in ``period``, with values unchanged.

    A symbol's last bar is considered still forming if it is less than five minutes older than the lake's latest timestamp.
    """
    raw_bars = lake.filter(period.contains("ts"))
    max_ts_micros = (
        lake.agg(unix_micros(F.max("ts"))).first()[0] if drop_forming else None
    )
    if max_ts_micros is not None:
        is_recent = col("ts") > timestamp_micros(lit(max_ts_micros - BAR * MICROS))
        recent_bars = raw_bars.filter(is_recent)
        forming_keys = recent_bars.groupBy("symbol").agg(F.max("ts").alias("ts"))
        raw_bars = raw_bars.filter(~is_recent).unionByName(
            recent_bars.join(forming_keys, list(BAR_KEY), "left_anti")
        )
    return deduplicate_bars(raw_bars, columns).drop("bar_id")
