"""Data maintenance jobs: lake snapshots, baseline fingerprints for regression tests, and signal store repair."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from candlemill.functions.numeric import null_to_false, null_to_zero
from candlemill.functions.times import parse_instant
from candlemill.operators.fingerprint import fingerprint
from candlemill.session import checkpoint
from candlemill.sources.bars import read_lake
from candlemill.sources.mixed_parquet import read_by_schema
from candlemill.sources.outputs import Run, resolve_latest_path
from candlemill.sources.signals import union_with_schema_merge, write_signals
from candlemill.sources.tables import read_table


class BaselineMismatch(Exception):
    """Raised when one or more tables differ from the saved baseline."""


def slice_lake(
    spark: SparkSession,
    lake: str,
    out: str,
    start: str,
    end: str,
    symbols: Sequence[str] = (),
) -> DataFrame:
    """Copy the raw bars from ``start`` (inclusive) to ``end`` (exclusive), optionally filtered by symbol.

    Returns the manifest, which is computed from the written files and saved alongside them as JSON Lines.
    """
    start_ts = parse_instant(start)
    end_ts = parse_instant(end)
    if end_ts <= start_ts:
        raise ValueError(f"the end, {end}, must be after the start, {start}")
    source_df = read_lake(spark, lake)
    if symbols:
        source_df = source_df.filter(col("symbol").isin(list(symbols)))
    slice_df = source_df.filter((col("ts") >= start_ts) & (col("ts") < end_ts)).select(
        "ts", *source_df.drop("ts").columns
    )
    with Run(spark, out) as run:
        written_df = run.table("bars", slice_df, by=["symbol"], order=["ts", "bar_id"])
        ts_bounds = [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]
        manifest = checkpoint(
            source_df.select("symbol")
            .distinct()
            .join(fingerprint(written_df, ["symbol"], ts_bounds), "symbol", "left")
            .withColumns(
                {
                    "n_rows": null_to_zero("n_rows"),
                    "start_ts": lit(start_ts),
                    "end_ts": lit(end_ts),
                }
            )
            .selectExpr(
                "symbol",
                "n_rows",
                "first_ts",
                "last_ts",
                "start_ts",
                "end_ts",
                "fingerprint AS checksum",
            )
        )
        manifest.write.json(
            run.path("manifest"), timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
        )
    return manifest


def compute_fingerprints(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of ``dataset``, ``n_rows`` and ``fingerprint`` for each named DataFrame."""
    fingerprint_dfs = (
        fingerprint(df).select(lit(name).alias("dataset"), "*")
        for name, df in datasets.items()
    )
    return reduce(DataFrame.union, fingerprint_dfs)


def write_baseline(current_df: DataFrame, baseline: str) -> None:
    """Save the output of ``compute_fingerprints`` as the new baseline."""
    with Run(current_df.sparkSession, baseline) as run:
        current_df.write.json(run.path("fingerprints"))


def read_baseline(spark: SparkSession, baseline: str) -> DataFrame:
    """Read the most recently saved baseline fingerprints."""
    path = resolve_latest_path(spark, f"{baseline}/latest/fingerprints")
    return spark.read.schema("dataset string, n_rows long, fingerprint string").json(
        path
    )


def compare(current_df: DataFrame, baseline: str) -> DataFrame:
    """Compare fingerprints with the baseline and add ``matches``, which is false if either side lacks the dataset."""
    baseline_df = read_baseline(current_df.sparkSession, baseline).drop("n_rows")
    joined_df = current_df.join(
        baseline_df.withColumnRenamed("fingerprint", "pinned"), "dataset", "full"
    )
    return joined_df.withColumn(
        "matches", null_to_false(col("fingerprint") == col("pinned"))
    ).drop("pinned")


def pin_baseline(spark: SparkSession, tables: Mapping[str, str], baseline: str) -> None:
    """Save the row counts and fingerprints of the given tables as the baseline."""
    write_baseline(
        compute_fingerprints(
            {name: read_table(spark, path) for name, path in tables.items()}
        ),
        baseline,
    )


def check_baseline(
    spark: SparkSession, tables: Mapping[str, str], baseline: str
) -> DataFrame:
    """Compare the given tables with the baseline, and raise ``BaselineMismatch`` listing any that differ."""
    current_df = compute_fingerprints(
        {name: read_table(spark, path) for name, path in tables.items()}
    )
    comparison_df = checkpoint(compare(current_df, baseline))
    mismatches = sorted(
        f"{row.dataset} (now {row.n_rows} rows)"
        for row in comparison_df.filter("NOT matches").collect()
    )
    if mismatches:
        raise BaselineMismatch(f"differs from the baseline: {', '.join(mismatches)}")
    return comparison_df


def repair_signal_store(spark: SparkSession, store: str, out: str) -> DataFrame:
    """Rewrite signal files with conflicting column types to a single schema, leaving the source store unchanged."""
    with Run(spark, out) as run:
        return write_signals(run, union_with_schema_merge(read_by_schema(spark, store)))
