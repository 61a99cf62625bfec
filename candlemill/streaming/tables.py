"""Merge-on-read Parquet tables for streaming upserts, which the append-only file sink does not support.

A micro-batch writes only new and updated rows to a new run directory, whose commit marker lists the directories that
make up each table. All of a job's tables therefore commit atomically, and a replayed batch is detected by its id.
Readers deduplicate by key, and ``compact_tables`` persists the deduplicated result. Directories are partitioned by
time, measured in days since the epoch.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, floor, lit

from candlemill.functions.times import DAY
from candlemill.operators.dedupe import keep_first, keep_last
from candlemill.session import configure_session, task_count, get_tuning_setting
from candlemill.sources import files
from candlemill.sources.outputs import (
    Run,
    list_finished_runs,
    read_run_metadata,
    run_number,
)
from candlemill.streaming.feeds import Feed


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and time partitioning column. Without a time column, all rows are assigned to day 0.

    Rows with the same ``key`` are deduplicated to the highest ``version``, or the lowest if ``first_wins`` is set.
    """

    name: str
    schema: str
    time: str | None = None
    key: tuple[str, ...] = ()
    version: str = "batch_id"
    first_wins: bool = False

    @property
    def day(self) -> str:
        """The SQL expression for a row's epoch day."""
        return "0" if self.time is None else f"unix_date(date({self.time}))"

    def is_on(self, days: Collection[int]) -> Column:
        """Build a predicate for the given epoch days. The range filter on the raw column enables data skipping."""
        if not days:
            return lit(False)
        start, end = (
            f"timestamp_seconds({day * DAY})" for day in (min(days), max(days) + 1)
        )
        days_sql = ", ".join(map(str, sorted(days)))
        return expr(
            f"{self.time} >= {start} AND {self.time} < {end} AND {self.day} IN ({days_sql})"
        )

    def days_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct epoch days in ``rows``. Their cardinality is low enough to collect to the driver."""
        return {row[0] for row in rows.selectExpr(self.day).distinct().collect()}

    def resolved(self, rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        """Deduplicate rows by key. ``within`` lists partitioning columns that are functionally dependent on the key."""
        deduplicate = keep_first if self.first_wins else keep_last
        return (
            deduplicate(rows, [*self.key, *within], self.version).select(rows.columns)
            if self.key
            else rows
        )


class TableStore:
    """The tables under ``<out>/tables`` as of the last committed batch, plus the current batch's writes."""

    def __init__(self, spark: SparkSession, out: str) -> None:
        self.spark = configure_session(spark)
        self.folder = f"{out}/tables"
        runs = list_finished_runs(spark, self.folder)
        defaults = {
            "batch_id": -1,
            "partition_days": get_tuning_setting(spark, "partitionDays"),
            "tables": {},
            "definitions": {},
        }
        self.note: dict[str, Any] = defaults | (
            read_run_metadata(spark, runs[-1]) if runs else {}
        )
        self.run: Run | None = None

    def rows(self, table: TableSpec, days: Collection[int] | None = None) -> DataFrame:
        """Read all row versions of a table, including superseded ones, optionally filtered to ``days``."""
        if days is None:
            return self._read_partitions(table, self._folders(table))
        partitions = {str(day // self.note["partition_days"]) for day in days}
        return self._read_partitions(table, partitions).filter(table.is_on(days))

    def read(self, table: TableSpec) -> DataFrame:
        """Read a table's current snapshot. Partitions that were written only once need no deduplication."""
        fragmented_partitions = self._scattered(table)
        compact_df = self._read_partitions(
            table, self._folders(table).keys() - fragmented_partitions
        )
        return (
            compact_df.union(self._current(table, fragmented_partitions))
            if fragmented_partitions
            else compact_df
        ).drop("batch_id")

    def added(self, table: TableSpec) -> DataFrame:
        """Read the rows that the current batch has written to a table."""
        return (
            self.spark.read.schema(table.schema)
            .parquet(self.run.path(table.name))
            .drop("part")
        )

    def merge(self, table: TableSpec, updates: DataFrame) -> None:
        """Deduplicate ``updates`` by key and upsert them. One shuffle serves both deduplication and file layout."""
        repartitioned_df = self._placed(table, updates).repartitionByRange(
            task_count(updates), "part", *table.key
        )
        self._write(table, table.resolved(repartitioned_df, within=["part"]))

    def append(self, table: TableSpec, rows: DataFrame) -> None:
        """Append new and updated rows, at most one per key. A batch may write to each table only once."""
        self._write(table, self._placed(table, rows).hint("rebalance", "part"))

    def append_in_place(self, table: TableSpec, rows: DataFrame) -> None:
        """Append without a shuffle, for rows that are already clustered by time."""
        self._write(table, self._placed(table, rows))

    def replace(self, table: TableSpec, rows: DataFrame) -> None:
        """Overwrite a state table, which holds one row per symbol."""
        self._folders(table).clear()
        self.append(table, rows)

    def compact(self, table: TableSpec) -> None:
        """Rewrite each partition that spans several directories into one, dropping superseded rows."""
        fragmented_partitions = self._scattered(table)
        deduplicated_df = self._current(table, fragmented_partitions)
        for partition in fragmented_partitions:
            del self._folders(table)[partition]
        self.append(table, deduplicated_df)

    def change(self, write_fn: Callable[[], None]) -> None:
        """Call ``write_fn`` in a new run and commit its writes atomically."""
        with Run(
            self.spark, self.folder, after=self.run and run_number(self.run.folder)
        ) as self.run:
            write_fn()
            self.run.note = self.note

    def _scattered(self, table: TableSpec) -> list[str]:
        return [
            partition
            for partition, folders in self._folders(table).items()
            if len(folders) > 1
        ]

    def _current(self, table: TableSpec, partitions: Collection[str]) -> DataFrame:
        rows = self._read_partitions(table, partitions)
        return (
            table.resolved(rows.repartitionByRange(task_count(rows), *table.key))
            if table.key
            else rows
        )

    def _placed(self, table: TableSpec, rows: DataFrame) -> DataFrame:
        partition = floor(expr(table.day) / self.note["partition_days"])
        versioned_df = rows.withColumn(
            "batch_id", lit(self.note["batch_id"]).cast("long")
        )
        return versioned_df.select(
            *self._read_partitions(table, ()).columns, partition.alias("part")
        )

    def _write(self, table: TableSpec, rows: DataFrame) -> None:
        path = self.run.path(table.name)
        rows.sortWithinPartitions("part", *table.key).write.partitionBy("part").parquet(
            path, compression="zstd"
        )
        self.note["definitions"][table.name] = asdict(table)
        for entry in files.list_matching(self.spark, f"{path}/part=*"):
            folder = f"{path}/{entry.name}".removeprefix(f"{self.folder}/")
            self._folders(table).setdefault(
                entry.name.removeprefix("part="), []
            ).append(folder)

    def _folders(self, table: TableSpec) -> dict[str, list[str]]:
        return self.note["tables"].setdefault(table.name, {})

    def _read_partitions(
        self, table: TableSpec, partitions: Collection[str]
    ) -> DataFrame:
        folders = [
            folder
            for partition in partitions
            for folder in self._folders(table).get(partition, [])
        ]
        return self.spark.read.schema(table.schema).parquet(
            *(f"{self.folder}/{folder}" for folder in folders)
        )


BatchHandler = Callable[[DataFrame, TableStore], None]


def process_feed(
    spark: SparkSession, feed: Feed, schema: str, out: str, handler: BatchHandler
) -> TableStore:
    """Apply ``handler`` to each micro-batch of a feed exactly once, and return the resulting tables."""
    tables = TableStore(spark, out)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > tables.note["batch_id"]:
            tables.note["batch_id"] = batch_id
            tables.change(partial(handler, batch, tables))

    feed.run(feed.read(spark, schema).writeStream.foreachBatch(process_batch), out)
    return tables


def compact_tables(spark: SparkSession, out: str) -> None:
    """Compact the small files in a stream's tables to keep reads fast. The stream must be stopped."""
    tables = TableStore(spark, out)
    for definition in list(tables.note["definitions"].values()):
        tables.change(partial(tables.compact, TableSpec(**definition)))
