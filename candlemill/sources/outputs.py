"""Versioned job outputs, stored in numbered run directories.

A job writes to a new directory such as ``<out>/run=000007`` and adds a completion marker last. Readers only see
finished runs, so a failed job leaves the previous result intact and a retry needs no cleanup. Nothing is overwritten.
A rerun supersedes a result by becoming ``<out>/latest``; an append-only table is the union of its finished runs.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from candlemill.functions.numeric import ColumnOrName
from candlemill.session import run_concurrently
from candlemill.sources import files

COMPLETION_MARKER = "_FINISHED.json"
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

SortOrder = Sequence[ColumnOrName]


class Run:
    """Context manager for a run directory. On success, the ``note`` metadata is saved in the completion marker.

    Pass the previous run number as ``after``, if known, to avoid listing all existing runs.
    """

    def __init__(self, spark: SparkSession, out: str, after: int | None = None) -> None:
        self.spark = spark
        self.note: dict[str, Any] = {}
        if after is None:
            after = max(
                (
                    run_number(entry.path)
                    for entry in files.list_matching(spark, f"{out}/run=*")
                ),
                default=0,
            )
        next_number = after + 1
        while not files.create_if_absent(
            spark, f"{out}/run={next_number:06d}/_STARTED"
        ):
            next_number += 1
        self.folder = f"{out}/run={next_number:06d}"

    def __enter__(self) -> Run:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            self.json(COMPLETION_MARKER, self.note)

    def path(self, name: str) -> str:
        """Return the path of the named output in this run."""
        return f"{self.folder}/{name}"

    def parquet(
        self, name: str, df: DataFrame, by: Sequence[str] = (), order: SortOrder = ()
    ) -> None:
        """Write a zstd-compressed Parquet table, partitioned by the ``by`` columns."""
        _range_partitioned_writer(df, by, order).parquet(
            self.path(name), compression="zstd"
        )
        self.note.setdefault("schemas", {})[name] = df.schema.toDDL()

    def read(self, name: str) -> DataFrame:
        """Read a table written by this run."""
        return self.spark.read.schema(self.note["schemas"][name]).parquet(
            self.path(name)
        )

    def table(
        self, name: str, df: DataFrame, by: Sequence[str] = (), order: SortOrder = ()
    ) -> DataFrame:
        """Write a table and read it back."""
        self.parquet(name, df, by, order)
        # Spark writes empty strings to the null partition. Partition keys are never null here, so restore them.
        return (
            self.read(name).fillna("", list(by)).select(*df.columns)
            if by
            else self.read(name)
        )

    def tables(self, dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back."""
        writes = [partial(self.table, name, df) for name, df in dfs.items()]
        return dict(zip(dfs, run_concurrently(self.spark, writes), strict=True))

    def add_rows(
        self, df: DataFrame, by: Sequence[str] = (), order: SortOrder = ()
    ) -> None:
        """Write this run's rows to an append-only table. Its other outputs must have an underscore prefix."""
        _range_partitioned_writer(df, by, order).parquet(
            self.folder, mode="append", compression="zstd"
        )

    def csv(
        self,
        name: str,
        df: DataFrame,
        by: Sequence[str] = (),
        order: SortOrder = (),
        **options: str,
    ) -> None:
        """Write CSV files, each with a header."""
        _range_partitioned_writer(df, by, order).options(**(CSV_OPTIONS | options)).csv(
            self.path(name)
        )

    def json(self, name: str, value: Any) -> None:
        """Write a small JSON document."""
        files.write_json(self.spark, self.path(name), value)


def _range_partitioned_writer(
    df: DataFrame, by: Sequence[str], order: SortOrder
) -> DataFrameWriter:
    """Build a writer that range-partitions rows to produce sorted files and split skewed ``by`` keys across files."""
    if not by:
        return (df.orderBy(*order) if order else df).write
    # Opening a file has a fixed cost, so set an explicit partition count to stop AQE from coalescing by size.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartitionByRange(n_partitions, *by, *order)
        .sortWithinPartitions(*by, *order)
        .write.partitionBy(*by)
    )


def run_number(folder: str) -> int:
    """Parse the run number from a run directory path."""
    return int(folder.rpartition("run=")[2])


def list_finished_runs(spark: SparkSession, out: str) -> list[str]:
    """List the directories of finished runs, oldest first."""
    markers = files.list_matching(spark, f"{out}/run=*/{COMPLETION_MARKER}")
    return sorted(
        (marker.path.rpartition("/")[0] for marker in markers), key=run_number
    )


def read_run_metadata(spark: SparkSession, run_dir: str) -> dict[str, Any]:
    """Read the metadata from a finished run's completion marker."""
    return files.read_json(spark, f"{run_dir}/{COMPLETION_MARKER}")


def build_checkpoint_key(tag: str, *settings: object) -> str:
    """Build a deterministic key for a unit of work from a readable tag and a hash of its settings."""
    digest = hashlib.sha256(
        json.dumps(settings, default=asdict, sort_keys=True).encode()
    ).hexdigest()
    return f"{tag}-{digest[:10]}"


def read_finished_keys(spark: SparkSession, out: str) -> set[str]:
    """Return the checkpoint ``keys`` recorded by finished runs, which identify work that a rerun can skip."""
    return {
        key
        for run in list_finished_runs(spark, out)
        for key in read_run_metadata(spark, run)["keys"]
    }


def read_from_all_runs(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Union the named table across all finished runs. Requires at least one finished run."""
    schemas = {
        run: read_run_metadata(spark, run)["schemas"][name]
        for run in list_finished_runs(spark, out)
    }
    dfs = (
        spark.read.schema(schema).parquet(f"{run}/{name}")
        for run, schema in schemas.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def resolve_latest_path(spark: SparkSession, path: str) -> str:
    """Resolve ``latest`` in ``<out>/latest/<name>`` to the latest finished run. Return other paths unchanged."""
    match = re.fullmatch(r"(.+)/latest(/.*)?", path)
    if match is None or files.exists(spark, path):
        return path
    runs = list_finished_runs(spark, match[1])
    if not runs:
        raise FileNotFoundError(f"no finished run in {match[1]}")
    return runs[-1] + (match[2] or "")


def has_run_folders(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains run directories."""
    return bool(files.list_matching(spark, f"{path}/run=*/_STARTED"))


def read_appended_rows(
    spark: SparkSession, out: str, schema: StructType | str
) -> DataFrame:
    """Read the rows that finished runs appended with ``add_rows``. The result is empty if no run has finished."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    runs = list_finished_runs(spark, out)
    reader = spark.read.schema(schema)
    return (
        (reader.option("basePath", out) if runs else reader)
        .parquet(*runs)
        .select(*schema.names)
    )
