"""Parse raw CSV bar files line by line, since each file has its own header, column order and timestamp format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count_if,
    left,
    length,
    lower,
    monotonically_increasing_id,
    nullifzero,
    split,
    transform,
    try_element_at,
    upper,
    when,
)

from candlemill.functions.numeric import null_to_false, null_to_zero, parse_decimal
from candlemill.functions.text import strip
from candlemill.functions.times import Period, parse_bar_time
from candlemill.operators.ordered import with_row_number
from candlemill.session import checkpoint, configure_session, spread
from candlemill.sources.bars import VALUE_TYPES

REQUIRED_FIELDS = ("open_time", "open", "high", "low", "close", "volume", "turnover")
FIELDS = ("open_time", *VALUE_TYPES)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name``, ``line_no`` and ``line_text`` from a directory of text files or a ``.parquet`` table.

    Large files are read in parallel splits, and line numbers are assigned afterwards.
    """
    if path.endswith(".parquet"):
        return configure_session(spark).read.parquet(path)
    lines = (
        configure_session(spark)
        .read.text(path)
        .select(
            "_metadata.file_name",
            col("_metadata.file_block_start").alias("_split"),
            monotonically_increasing_id().alias("_read_order"),
            col("value").alias("line_text"),
        )
    )
    order_cols = ["_split", "_read_order"]
    return checkpoint(
        with_row_number(lines, "line_no", order_cols, ["file_name"]).drop(*order_cols)
    )


def parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's header into ``at_<field>`` columns: the field's 1-based position, or null if missing."""
    header_names = transform(split("line_text", ","), lambda name: strip(name))
    return (
        lines.filter(col("line_no") == 1)
        .select("file_name", header_names.alias("names"))
        .select(
            "file_name",
            *(
                nullifzero(array_position("names", name)).alias(f"at_{name}")
                for name in FIELDS
            ),
        )
    )


def _is_missing_required_columns() -> Column:
    return sum(col(f"at_{name}") for name in REQUIRED_FIELDS).isNull()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Return each non-blank data line with its raw text, typed values and ``verdict`` (``ok`` or an error code)."""
    raw_fields = {
        name: strip(try_element_at("_cells", col(f"at_{name}").cast("int")))
        for name in FIELDS
    }
    parsed_values = {
        name: parse_decimal(col(name), dtype) for name, dtype in VALUE_TYPES.items()
    }
    line_status = (
        when(_is_missing_required_columns(), "missing_columns")
        .when(col("ts").isNull(), "bad_time")
        .when(~null_to_false(col("close") > 0), "bad_close")
        .otherwise("ok")
    )
    return (
        spread(lines)
        .filter((col("line_no") > 1) & (strip("line_text") != ""))
        .join(parse_headers(lines), "file_name", "left")
        .withColumn("_cells", split("line_text", ","))
        .withColumns(raw_fields)
        .withColumns({"ts": parse_bar_time(col("open_time")), **parsed_values})
        .select(
            "file_name",
            "line_no",
            line_status.alias("verdict"),
            "ts",
            *VALUE_TYPES,
            "line_text",
        )
    )


def symbol_files(lines: DataFrame) -> DataFrame:
    """Map each symbol to its ``file_name`` (SYMBOL.csv, case-insensitive), taking the first match in sort order."""
    csv_files = (
        lines.select("file_name").distinct().filter(lower("file_name").endswith(".csv"))
    )
    symbol = upper(left("file_name", length("file_name") - len(".csv")))
    return csv_files.groupBy(symbol.alias("symbol")).agg(
        F.min("file_name").alias("file_name")
    )


def validate_files(
    requested: DataFrame,
    file_headers: DataFrame,
    parsed_lines: DataFrame,
    period: Period,
) -> DataFrame:
    """Return a file-level validation status for each requested symbol, with summary statistics for accepted files.

    ``requested`` has ``symbol``, a nullable ``file_name``, and ``stored`` (whether the symbol is already in the lake).
    """
    in_period = period.contains("ts")
    file_stats = parsed_lines.groupBy("file_name").agg(
        bool_or(col("ts").isNull()).alias("bad_time"),
        bool_or(in_period & (col("verdict") == "bad_close")).alias("bad_close"),
        count_if(in_period).alias("n_rows"),
        F.min(when(in_period, col("ts"))).alias("first_ts"),
        F.max(when(in_period, col("ts"))).alias("last_ts"),
        F.sum(when(in_period, col("volume"))).alias("sum_volume"),
    )
    status = (
        when(col("file_name").isNull(), "no_file")
        .when(col("stored"), "skipped")
        .when(_is_missing_required_columns(), "missing_columns")
        .when(col("bad_time"), "bad_time")
        .when(col("bad_close"), "bad_close")
        .otherwise("converted")
    )
    metrics = {
        "n_rows": null_to_zero("n_rows"),
        **{name: col(name) for name in ("first_ts", "last_ts", "sum_volume")},
        "has_open_interest": col("at_open_interest").isNotNull(),
        "has_funding": col("at_funding_rate").isNotNull(),
    }
    is_converted = col("status") == "converted"
    return (
        requested.join(file_headers, "file_name", "left")
        .join(file_stats, "file_name", "left")
        .withColumn("status", status)
        .select(
            "symbol",
            "status",
            *(when(is_converted, value).alias(name) for name, value in metrics.items()),
        )
    )
