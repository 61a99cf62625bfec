"""Match signals to stored trades so that scoring can replay the features the model was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from candlemill.functions.numeric import null_to_zero
from candlemill.functions.text import normalise_symbol
from candlemill.functions.times import BAR, bucket
from candlemill.operators.ordered import with_running_aggregates
from candlemill.session import checkpoint

STEP_JOIN_KEYS = ["_symbol", "_step"]


def _placed(df: DataFrame, ts_col: str, id_col: str) -> DataFrame:
    return df.select(
        normalise_symbol("symbol").alias("_symbol"),
        bucket(ts_col, BAR).alias("_step"),
        "entry",
        id_col,
    )


def match_nearest_trades(signals: DataFrame, trades: DataFrame) -> DataFrame:
    """Return the nearest ``trade_id`` and the candidate count (``n_candidates``) for each ``signal_id``.

    Candidates are trades with the same symbol and 5-minute bucket, ranked by entry price distance. Null prices rank
    last and ties go to the lowest id. Signals and trade prices are sorted together and each signal is compared only
    with the two adjacent prices, which avoids a cross product of signals and trades in a skewed bucket.
    """
    prices = (
        _placed(trades.dropna(subset="entry_ts"), "entry_ts", "trade_id")
        .groupBy(*STEP_JOIN_KEYS, "entry")
        .agg(F.min("trade_id").alias("trade_id"), count("*").alias("n"))
    )
    is_price = col("signal_id").isNull()
    ranked = checkpoint(
        with_running_aggregates(
            prices.unionByName(
                _placed(signals, "ts", "signal_id"), allowMissingColumns=True
            ),
            STEP_JOIN_KEYS,
            [asc_nulls_last("entry"), "signal_id"],
            sums={"rung": is_price.cast("int")},
            totals={"n_candidates": "n"},
        )
    )
    ranked_prices = ranked.filter(is_price).select(
        *STEP_JOIN_KEYS, "rung", col("entry").alias("price"), "trade_id"
    )
    distance = coalesce(F.abs(col("price") - col("entry")), lit(float("inf")))
    sort_key = when(col("trade_id").isNotNull(), struct(distance, "trade_id"))
    return (
        ranked.filter(~is_price)
        .drop("trade_id")
        .withColumn("rung", explode(array("rung", col("rung") + 1)))
        .join(ranked_prices, [*STEP_JOIN_KEYS, "rung"], "left")
        .groupBy("signal_id", null_to_zero("n_candidates").alias("n_candidates"))
        .agg(min_by("trade_id", sort_key).alias("trade_id"))
    )


def with_replayed_features(
    df: DataFrame, matches: DataFrame, trades: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Join ``match_nearest_trades`` output on ``signal_id`` and overwrite features with the trade's non-null values."""
    stored = trades.select("trade_id", struct(*features).alias("_stored"))
    replayed = {name: coalesce(f"_stored.{name}", name) for name in features}
    return (
        df.join(matches.join(stored, "trade_id", "left"), "signal_id")
        .withColumns(replayed)
        .drop("_stored")
    )
