"""Streaming jobs that apply cooldowns and model scoring to incoming signals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros, when

from candlemill.functions.times import MICROS, MINUTE, add_seconds
from candlemill.modelling.signal_filter import SignalFilter
from candlemill.operators.ordered import with_running_aggregates
from candlemill.operators.spacing import throttle_events
from candlemill.session import checkpoint, run_concurrently
from candlemill.sources.signals import SIGNAL_SCHEMA
from candlemill.streaming.feeds import Feed
from candlemill.streaming.tables import TableSpec, TableStore, process_feed
from candlemill.trading.gates import PROBABILITY_THRESHOLD

DECISIONS = TableSpec(
    "decisions",
    "signal_id long, symbol string, ts timestamp, decision string, lock_until timestamp",
)
LAST_ACCEPTED = TableSpec("last_kept", "symbol string, ts timestamp")


def cooldown_batch(cooldown_minutes: int, batch: DataFrame, tables: TableStore) -> None:
    """Append the batch's ``DECISIONS`` and update ``LAST_ACCEPTED``, without shuffling a whole symbol into one task.

    A signal can only be accepted if its timestamp exceeds those of all earlier arrivals. These candidates are in
    event-time order, so throttling decides them. Every other decision follows from the last accepted time before it.
    """
    cooldown_seconds = cooldown_minutes * MINUTE
    keys = ["symbol"]
    signals = batch.select("signal_id", "symbol", "ts")
    # Seed each symbol with its last accepted signal, which has a null id and therefore sorts first.
    seeded_df = signals.unionByName(
        tables.read(LAST_ACCEPTED), allowMissingColumns=True
    )
    in_order_df = with_running_aggregates(
        seeded_df, keys, ["signal_id"], peaks={"mark": "ts"}
    ).filter("ts = mark")
    deduplicated_df = in_order_df.groupBy("symbol", "ts").agg(
        F.min(struct("signal_id"))["signal_id"].alias("signal_id")
    )
    ts_micros = unix_micros("ts")
    accepted_df = checkpoint(
        throttle_events(
            deduplicated_df,
            keys,
            ts_micros,
            ts_micros + cooldown_seconds * MICROS,
            step=MINUTE * MICROS,
        )
    )

    rejected_df = signals.join(accepted_df, "signal_id", "left_anti")
    flagged_df = accepted_df.withColumn("kept_ts", col("ts")).unionByName(
        rejected_df, allowMissingColumns=True
    )
    is_accepted = col("kept_ts").isNotNull()
    is_late = col("ts") < col("last_kept")
    decisions_df = with_running_aggregates(
        flagged_df, keys, ["signal_id"], peaks={"last_kept": "kept_ts"}
    ).withColumns(
        {
            "decision": when(is_accepted, "kept")
            .when(is_late, "late")
            .otherwise("cooldown"),
            "lock_until": add_seconds("last_kept", cooldown_seconds),
        }
    )
    writes = [
        lambda: tables.append(DECISIONS, decisions_df.dropna(subset="signal_id")),
        lambda: tables.replace(
            LAST_ACCEPTED, accepted_df.groupBy("symbol").agg(F.max("ts").alias("ts"))
        ),
    ]
    run_concurrently(batch.sparkSession, writes)


def cool_down(
    spark: SparkSession, feed: Feed, out: str, cooldown_minutes: int = 240
) -> DataFrame:
    """Classify each signal as ``kept``, in ``cooldown``, or ``late`` (older than its symbol's last accepted signal)."""
    if cooldown_minutes <= 0:
        raise ValueError(f"cooldown_minutes must be positive, not {cooldown_minutes}")
    return process_feed(
        spark, feed, SIGNAL_SCHEMA, out, partial(cooldown_batch, cooldown_minutes)
    ).read(DECISIONS)


def score_arrivals(
    spark: SparkSession,
    feed: Feed,
    model: str,
    out: str,
    threshold: float = PROBABILITY_THRESHOLD,
    schema: str = SIGNAL_SCHEMA,
) -> DataFrame:
    """Score signals with a saved model and append the predictions. Fail fast if the schema lacks a model input."""
    scored_df = SignalFilter.load(spark, model).score(
        feed.read(spark, schema), strict=True
    )
    return feed.append(
        scored_df.withColumn("take_signal", col("p_cal") >= threshold),
        out,
        "predictions",
    )
