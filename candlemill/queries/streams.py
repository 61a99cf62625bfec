"""Queries that run the streaming jobs by replaying a stored table in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.queries.dataset import Dataset
from candlemill.queries.models import saved_filter
from candlemill.sources.tables import read_table
from candlemill.streaming import averages, bars, signals
from candlemill.streaming.feeds import Feed, replay_as_feed

ARRIVAL_ORDER = {"bars": "bar_id", "signals": "signal_id"}


def _create_replay_feed(data: Dataset, table: str) -> tuple[Feed, str]:
    """Replay a table as a file-based feed and return the feed with a fresh output directory."""
    table_path, work_dir = data.job_paths(table)
    return (
        replay_as_feed(
            read_table(data.spark, table_path),
            ARRIVAL_ORDER[table],
            f"{work_dir}/landed",
        ),
        f"{work_dir}/out",
    )


def stream_bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all incoming bars and return the resulting bar table."""
    return bars.upsert_bars(
        spark, *_create_replay_feed(Dataset(spark, data_dir), "bars")
    )


def stream_late_bar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appended, duplicate and late-arriving bars per symbol."""
    return bars.audit_late_bars(
        spark, *_create_replay_feed(Dataset(spark, data_dir), "bars")
    )


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream into hourly bars, returning only closed windows."""
    return bars.hourly_bars(
        spark, *_create_replay_feed(Dataset(spark, data_dir), "bars")
    )


def stream_sliding_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and extreme volume over one-day sliding windows."""
    return bars.sliding_volume(
        spark, *_create_replay_feed(Dataset(spark, data_dir), "bars")
    )


def stream_ema_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stateful moving averages for each accepted bar."""
    return averages.running_averages(
        spark, *_create_replay_feed(Dataset(spark, data_dir), "bars")
    )


def stream_signal_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each signal as accepted or suppressed by its symbol's cooldown."""
    return signals.cool_down(
        spark, *_create_replay_feed(Dataset(spark, data_dir), "signals")
    )


def stream_score_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each signal on arrival and flag whether to trade it."""
    data = Dataset(spark, data_dir)
    feed, output_dir = _create_replay_feed(data, "signals")
    return signals.score_arrivals(spark, feed, saved_filter(data), output_dir)
