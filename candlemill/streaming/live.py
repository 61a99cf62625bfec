"""Append-only resampled bars for consumers that cannot handle updates: each bar is emitted once and is final.

Unlike the ``streaming.bars`` tables, this drops very late records so that a watermark can bound the state size.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.times import TIMEFRAMES
from candlemill.operators.resample import roll_up
from candlemill.sources import files
from candlemill.sources.bars import BAR_KEY, BAR_SCHEMA, OHLCV, drop_incomplete_bars
from candlemill.streaming.feeds import Feed

log = logging.getLogger(__name__)

# Spark retains progress for the last 100 micro-batches, which take far longer than this polling interval.
PROGRESS_POLL_SECONDS = 2


def _record_late_deliveries(
    spark: SparkSession, query: StreamingQuery, folder: str
) -> None:
    """Poll a query until it terminates, writing a JSON report for each micro-batch that dropped late records."""
    last_recorded_batch_id, is_terminated = -1, False
    while not is_terminated:
        try:
            is_terminated = query.awaitTermination(PROGRESS_POLL_SECONDS)
        finally:
            for progress in query.recentProgress:
                n_late = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                )
                path = f"{folder}/batch-{progress.batchId}.json"
                if (
                    n_late
                    and progress.batchId > last_recorded_batch_id
                    and not files.exists(spark, path)
                ):
                    files.write_json(
                        spark, path, {"batch_id": progress.batchId, "n_late": n_late}
                    )
                    log.warning(
                        "%d deliveries in batch %d came too late to count",
                        n_late,
                        progress.batchId,
                    )
                    last_recorded_batch_id = progress.batchId


def final_bars(
    spark: SparkSession,
    feed: Feed,
    out: str,
    timeframe: str = "1h",
    wait_minutes: int = 30,
) -> DataFrame:
    """Append each window's bar once event time is ``wait_minutes`` past the end of the window.

    Input bars are deduplicated. Records that arrive behind the watermark are dropped, and the count for each
    micro-batch is logged and written to ``<out>/late``.
    """
    resampled_df = (
        drop_incomplete_bars(feed.read(spark, BAR_SCHEMA).select(*BAR_KEY, *OHLCV))
        .withWatermark("ts", f"{wait_minutes} minutes")
        .dropDuplicates(list(BAR_KEY))
        .transform(roll_up, window("ts", f"{TIMEFRAMES[timeframe]} seconds"))
        .withColumn("ts", col("ts.start"))
    )
    query = feed.start(
        resampled_df.writeStream.format("parquet").option("path", f"{out}/bars"), out
    )
    _record_late_deliveries(spark, query, f"{out}/late")
    return spark.read.schema(resampled_df.schema).parquet(f"{out}/bars")
