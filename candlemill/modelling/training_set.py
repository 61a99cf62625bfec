"""Build the signal filter's training set. Features come only from signals, and labels from their trades."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_micros

from candlemill.functions.expressions import derive
from candlemill.functions.numeric import to_flag
from candlemill.functions.text import strip_lot_multiplier
from candlemill.functions.times import CLOCK_FEATURES, DAY, MICROS
from candlemill.modelling.encoding import Features
from candlemill.operators.dedupe import keep_last, require_unique
from candlemill.session import checkpoint
from candlemill.sources.columns import require_columns
from candlemill.sources.signals import SIGNAL_FEATURES

DERIVED_FEATURES = {
    "atr_pct": "try_divide(atr, entry)",
    "break_dist_atr": "try_divide(entry - break_level, atr_1h)",
    "rs_pct": "coalesce(rs_pct, -1)",
    "vol_spike": "int(vol_spike)",
    **CLOCK_FEATURES,
}
FILTER_FEATURES = Features(
    numeric=tuple(dict.fromkeys((*DERIVED_FEATURES, *SIGNAL_FEATURES))),
    categorical=("pullback_type", "entry_rule"),
)
SIGNAL_INPUTS = (
    "ts",
    "entry",
    "atr",
    "break_level",
    "vol_spike",
    *SIGNAL_FEATURES,
    *FILTER_FEATURES.categorical,
)
LABELS = {
    "y_pnl_pos": "pnl_r >= 0",
    "y_hit_tp": "exit_reason IN ('tp_final', 'trail')",
    "y_mfe": "mfe_over_atr >= 2",
}
HALF_LIFE_DAYS = 180


def with_entry_features(signals: DataFrame) -> DataFrame:
    """Add ``DERIVED_FEATURES``. Shared by training, batch scoring and stream scoring."""
    return derive(signals, **DERIVED_FEATURES)


def interaction_columns(names: Sequence[str]) -> dict[str, Column]:
    """Return the pairwise products of the given features, named ``a__x__b``."""
    return {f"{a}__x__{b}": col(a) * col(b) for a, b in combinations(names, 2)}


def with_recency_weight(
    df: DataFrame, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Add a ``sample_weight`` that decays exponentially with age, measured from the latest ``entry_ts``."""
    latest_micros = df.agg(unix_micros(F.max("entry_ts"))).first()[0]
    age_days = (lit(latest_micros) - unix_micros("entry_ts")) / (DAY * MICROS)
    return df.withColumn("sample_weight", F.pow(0.5, age_days / half_life_days))


def get_latest_signal_inputs(signals: DataFrame, description: str) -> DataFrame:
    """Return the filter inputs of the last stored signal per symbol and timestamp.

    Raises an error naming any missing input columns.
    """
    required = ["signal_id", "symbol", *SIGNAL_INPUTS]
    return keep_last(
        require_columns(signals, required, description).select(*required),
        ["symbol", "ts"],
        "signal_id",
    )


def build_training_set(
    trades: DataFrame,
    signals: DataFrame,
    half_life_days: float = HALF_LIFE_DAYS,
    ignore_lots: bool = False,
) -> DataFrame:
    """Return one row per distinct trade, inner-joined to the last stored signal for its symbol and entry time.

    With ``ignore_lots``, symbol matching ignores case and lot multipliers.
    """
    if ignore_lots:
        trades, signals = (
            df.withColumn("symbol", strip_lot_multiplier("symbol"))
            for df in (trades, signals)
        )
    latest = get_latest_signal_inputs(signals, "signals for training")
    labels = [to_flag(expr(rule)).alias(name) for name, rule in LABELS.items()]
    outcomes = trades.select(
        "trade_id", "symbol", "entry_ts", col("entry_ts").alias("ts"), *labels
    )
    matched = checkpoint(outcomes.join(with_entry_features(latest), ["symbol", "ts"]))
    require_unique(matched, ["trade_id"], "the training set")
    return with_recency_weight(matched, half_life_days)
