"""Incremental exponential moving averages over a bar stream, with one state row per symbol.

Duplicates are dropped before any shuffle by symbol. Each symbol's rows in a micro-batch are split into ranges and
chunks, as for historical data, so even one large single-symbol file is processed in parallel across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.expressions import derive, aggregate_named
from candlemill.functions.times import DAY
from candlemill.market import indicators
from candlemill.operators.dedupe import keep_last
from candlemill.operators.history import Indicators, compute_indicators
from candlemill.operators.series import Series
from candlemill.sources.bars import BAR_KEY, BAR_SCHEMA, HLC, drop_incomplete_bars
from candlemill.streaming.bars import with_high_watermarks
from candlemill.streaming.feeds import Feed
from candlemill.streaming.tables import TableSpec, TableStore, process_feed

AVERAGES = TableSpec(
    "averages",
    "symbol string, ts timestamp, n_seen long, ema_9 double, ema_21 double, atr double",
    "ts",
)
STATE = TableSpec("state", f"{AVERAGES.schema}, close double")

# Smoothing starts from the first value, so each symbol's state is prepended as a seed bar whose range equals the ATR.
SEED_BAR_EXPRS = (
    "symbol",
    "ts",
    "n_seen AS n_before",
    "ema_9",
    "ema_21",
    "atr AS high",
    "0D AS low",
    "close",
)
INCREMENTAL_INDICATORS = Indicators.plain(
    ema_9=indicators.ema("ema_9", 9),
    ema_21=indicators.ema("ema_21", 21),
    atr=indicators.atr(),
    close="close",
) | Indicators(
    stats={"is_new": "is_new", "n_before": "n_before"},
    outputs={"is_new": "is_new", "n_seen": "row_no + coalesce(n_before - 1, 0)"},
    filled=frozenset({"n_before"}),
)


def averages_batch(batch: DataFrame, tables: TableStore) -> None:
    """Append to ``AVERAGES`` for bars past their symbol's high watermark, and update ``STATE`` to the latest bar."""
    state = tables.read(STATE)
    new_bars = with_high_watermarks(
        drop_incomplete_bars(batch).select(*BAR_KEY, "bar_id", *HLC), state
    ).filter("is_new")
    inputs = derive(new_bars.drop("bar_id", "mark"), ema_9="close", ema_21="close")
    series = Series.pack(
        inputs.unionByName(state.selectExpr(*SEED_BAR_EXPRS), allowMissingColumns=True),
        ["symbol"],
        DAY,
    )
    tables.append_in_place(
        AVERAGES, compute_indicators(series, INCREMENTAL_INDICATORS).filter("is_new")
    )
    latest_averages = keep_last(
        tables.added(AVERAGES).unionByName(state.drop("close")), ["symbol"], "ts"
    )
    latest_closes = aggregate_named(
        series.slabs.groupBy("symbol"), close="max_by(element_at(close, -1), slab)"
    )
    tables.replace(STATE, latest_averages.join(latest_closes, "symbol"))


def running_averages(spark: SparkSession, feed: Feed, out: str) -> DataFrame:
    """Append moving averages for each complete bar that is newer than its symbol's high watermark."""
    return process_feed(spark, feed, BAR_SCHEMA, out, averages_batch).read(AVERAGES)
