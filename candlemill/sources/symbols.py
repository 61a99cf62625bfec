"""Watch list handling and instrument metadata checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_trunc,
    lit,
    regexp_extract,
    upper,
    when,
)

from candlemill.functions.numeric import null_to_zero
from candlemill.functions.times import from_epoch
from candlemill.operators.dedupe import keep_last
from candlemill.session import checkpoint, get_tuning_setting


def read_watch_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a watch list from a text file or a ``.parquet`` table with a ``line_text`` column."""
    lines = (
        spark.read.parquet(path)
        if path.endswith(".parquet")
        else spark.read.text(path).toDF("line_text")
    )
    return parse_watch_list(lines)


def parse_watch_list(lines: DataFrame) -> DataFrame:
    """Return ``symbol`` and ``n_lines``, where the symbol is a line's first token before any ``#``, upper-cased."""
    first_token = upper(regexp_extract("line_text", r"^\s*([^\s#]*)", 1))
    return (
        lines.groupBy(first_token.alias("symbol"))
        .agg(count("*").alias("n_lines"))
        .filter("symbol != ''")
    )


def reconcile_symbols(watch_list: DataFrame, lake: DataFrame) -> DataFrame:
    """Classify watch list and lake symbols as ``usable``, ``no_data`` or ``unlisted``. An empty list allows all."""
    watch_list = checkpoint(watch_list)
    row_counts = lake.groupBy(upper("symbol").alias("symbol")).agg(
        count("*").alias("n_rows")
    )
    status = (
        when(col("n_rows").isNull(), "no_data")
        .when(col("n_lines").isNotNull() | lit(watch_list.isEmpty()), "usable")
        .otherwise("unlisted")
    )
    return watch_list.join(row_counts, "symbol", "full").select(
        "symbol",
        status.alias("status"),
        null_to_zero("n_lines").alias("n_lines"),
        null_to_zero("n_rows").alias("n_rows"),
    )


def filter_listed_symbols(lake: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Filter the lake to the symbols that ``reconcile_symbols`` classifies as usable.

    A watch list within the ``broadcastRows`` limit is broadcast to avoid shuffling the lake.
    """
    listed_symbols = checkpoint(watch_list.select(col("symbol").alias("_listed")))
    n_listed = listed_symbols.count()
    if n_listed == 0:
        return lake
    join_strategy = (
        "broadcast"
        if n_listed <= get_tuning_setting(lake.sparkSession, "broadcastRows")
        else "merge"
    )
    return lake.join(
        listed_symbols.hint(join_strategy),
        upper("symbol") == col("_listed"),
        "left_semi",
    )


def with_bars_flag(signals: DataFrame, lake: DataFrame) -> DataFrame:
    """Add a ``kept`` flag indicating whether the signal's symbol exists in the lake."""
    lake_symbols = lake.select("symbol").distinct().withColumn("kept", lit(True))
    return (
        signals.drop("kept")
        .join(lake_symbols, "symbol", "left")
        .fillna(False, ["kept"])
    )


def audit_launch_dates(instruments: DataFrame, trades: DataFrame) -> DataFrame:
    """Return each traded symbol's launch time from its latest snapshot, and the number of trades before launch.

    ``trades`` must already be deduplicated.
    """
    launch_ts = when(
        col("launch_time") > 0, date_trunc("millisecond", from_epoch("launch_time"))
    )
    snapshots = instruments.select(
        upper("symbol").alias("symbol"),
        "snapshot_id",
        "category",
        launch_ts.alias("launch_ts"),
    )
    entry_counts = trades.groupBy(upper("symbol").alias("symbol"), "entry_ts").count()
    return (
        entry_counts.join(
            keep_last(snapshots, ["symbol"], "snapshot_id"), "symbol", "left"
        )
        .groupBy(
            "symbol",
            col("snapshot_id").isNotNull().alias("known"),
            "category",
            "launch_ts",
        )
        .agg(
            F.sum("count").alias("n_trades"),
            null_to_zero(
                F.sum(when(col("entry_ts") < col("launch_ts"), col("count")))
            ).alias("n_before_launch"),
        )
    )
