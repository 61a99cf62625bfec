"""Parquet file stream sources, and a helper that replays a stored table as a stream."""

from __future__ import annotations

import io
import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from candlemill.operators.ordered import range_partition_id
from candlemill.session import configure_session, with_session_settings
from candlemill.sources import files

REPLAY_MIN_BATCHES = 3
MIN_FILE_ROWS, MAX_FILE_ROWS = 100_000, 2_000_000
BATCH_FILES = 16
# Concurrent writers let a task write to several batch partitions without sorting its rows by batch first.
LANDING_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


@dataclass(frozen=True)
class Feed:
    """A landing directory whose files are streamed oldest first. ``files_per_batch`` limits the micro-batch size.

    A query stops after processing the available files, unless ``poll_seconds`` is set to poll for new ones.
    """

    folder: str
    files_per_batch: int = 1
    poll_seconds: int | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return a streaming DataFrame with the given schema."""
        reader = (
            configure_session(spark)
            .readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
        )
        return reader.parquet(self.folder)

    def start(self, writer: DataStreamWriter, out: str) -> StreamingQuery:
        """Start a query on this feed. It checkpoints to ``<out>/checkpoint`` and resumes from there on restart."""
        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{out}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(self, writer: DataStreamWriter, out: str) -> None:
        """Start a query and block until it terminates."""
        self.start(writer, out).awaitTermination()

    def append(self, stream_df: DataFrame, out: str, name: str) -> DataFrame:
        """Append a stream to the Parquet table ``<out>/<name>`` with exactly-once semantics, and return the table."""
        self.run(
            stream_df.writeStream.format("parquet").option("path", f"{out}/{name}"), out
        )
        return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
            f"{out}/{name}"
        )


def replay_as_feed(df: DataFrame, arrival_col: str, folder: str) -> Feed:
    """Write a stored table to a new directory and return a feed that replays it in ``arrival_col`` order.

    Each micro-batch covers one range of that column. Rows within a batch are unordered, so the write needs no shuffle.
    Very large tables produce more batches rather than larger ones, which limits the work lost on interruption.
    """
    spark, n_rows = df.sparkSession, df.count()
    n_batches = max(
        math.ceil(n_rows / (BATCH_FILES * MAX_FILE_ROWS)), REPLAY_MIN_BATCHES
    )
    rows_per_file = max(n_rows // (n_batches * BATCH_FILES), MIN_FILE_ROWS)
    batched_df = with_session_settings(
        df.withColumn("batch_no", range_partition_id(df, arrival_col, n_batches)),
        LANDING_SETTINGS,
    )
    batched_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "batch_no"
    ).parquet(folder, compression="zstd")
    batch_dirs = [f"{folder}/batch_no={batch_no}" for batch_no in range(n_batches)]
    files_per_batch = _pad_with_empty_files(spark, batch_dirs)

    def list_batch_files() -> list[files.FileEntry]:
        return [
            entry
            for batch_dir in batch_dirs
            for entry in files.list_matching(spark, f"{batch_dir}/part-*")
        ]

    # The file source orders files by modification time, so set those times to match the batch directory order.
    ordered_files = list_batch_files()
    for age_seconds, entry in enumerate(reversed(ordered_files)):
        files.set_modification_time(
            spark, entry.path, ordered_files[0].modified_millis - 1000 * age_seconds
        )
    modified_times = [entry.modified_millis for entry in list_batch_files()]
    if modified_times != sorted(set(modified_times)):
        raise OSError(
            f"cannot replay in order: modification times cannot be set under {folder}"
        )
    return Feed(f"{folder}/batch_no=*", files_per_batch)


def _pad_with_empty_files(spark: SparkSession, batch_dirs: Sequence[str]) -> int:
    """Pad all directories to the same file count and return it, since a feed splits micro-batches by file count."""
    file_counts = [
        len(files.list_matching(spark, f"{batch_dir}/part-*"))
        for batch_dir in batch_dirs
    ]
    empty_parquet = io.BytesIO()
    pq.write_table(pa.table({"filler": pa.array([], pa.int32())}), empty_parquet)
    n_files = max(*file_counts, 1)
    for batch_dir, file_count in zip(batch_dirs, file_counts, strict=True):
        for file_no in range(file_count, n_files):
            files.write_bytes(
                spark,
                f"{batch_dir}/part-filler-{file_no}.parquet",
                empty_parquet.getvalue(),
            )
    return n_files
