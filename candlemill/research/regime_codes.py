"""Encode each trade's market conditions as discrete regime codes, using cutpoints derived from the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, upper, when

from candlemill.functions.text import state_label
from candlemill.operators.quantiles import describe
from candlemill.sources.columns import add_missing_columns
from candlemill.sources.tables import TRADE_TYPES

TERCILE_CODES = {
    "freshness_code": "days_since_prev_break",
    "compression_code": "consolidation_range_atr",
    "impulse_code": "vol_mult",
}
REGIME_SETS = {
    "s1": "regime_code_1d",
    "s2": "2 * markov_state_4h + vol_code",
    "s3": "3 * funding_code + oi_code + 4",
    "s4": "2 * (crowd_side + 1) + trend_code",
    "s5": "2 * lead_risk_code + int(regime_up)",
    "s6": "3 * freshness_code + compression_code",
}
CODES = (
    "trend_code",
    "vol_code",
    "funding_code",
    "oi_code",
    *TERCILE_CODES,
    "lead_risk_code",
    "risk_on",
    *REGIME_SETS,
)
STORED_REGIMES = ("markov_state_4h", "crowd_side", "regime_up")
NUMERIC_INPUTS = (
    "funding_rate",
    "oi_z_7d",
    "oi_pct_1d",
    "lead_vol_level",
    *TERCILE_CODES.values(),
)
INPUTS = (*NUMERIC_INPUTS, *STORED_REGIMES, "regime_code_1d", "lead_trend_slope")
MIN_FUNDING_BAND = 1e-8


@dataclass(frozen=True)
class Cutpoints:
    """Thresholds for the regime codes. The fields are JSON-serialisable so scoring can reuse those fitted in research."""

    funding_band: float
    open_interest_column: str
    terciles: dict[str, list[float | None]]

    def tercile(self, col_name: str) -> Column:
        """Bucket a numeric column into terciles: 0 (low), 1 (middle) or 2 (high)."""
        value, (low, high) = col(col_name), self.terciles[col_name]
        return when(value >= high, 2).when(value <= low, 0).when(value > low, 1)


def _with_inputs(trades: DataFrame) -> DataFrame:
    return add_missing_columns(trades, {name: TRADE_TYPES[name] for name in INPUTS})


def find_cutpoints(trades: DataFrame) -> Cutpoints:
    """Compute exact cutpoints from deduplicated trades. Open interest uses its percentage change if there is no z-score."""
    inputs = _with_inputs(trades).withColumn("funding_rate", F.abs("funding_rate"))
    unpivoted = inputs.unpivot([], list(NUMERIC_INPUTS), "name", "value")
    stats_df = describe(
        unpivoted, ["name"], "value", {"q20": 0.2, "q33": 0.33, "q66": 0.66}
    )
    stats = {row.name: row for row in stats_df.collect()}
    return Cutpoints(
        funding_band=max(
            stats["funding_rate"].q20 if "funding_rate" in stats else 0,
            MIN_FUNDING_BAND,
        ),
        open_interest_column="oi_z_7d" if "oi_z_7d" in stats else "oi_pct_1d",
        terciles={
            name: [stats[name].q33, stats[name].q66] if name in stats else [None, None]
            for name in NUMERIC_INPUTS
        },
    )


def _daily_codes(columns: Sequence[str], fall_back_by_row: bool) -> dict[str, Column]:
    """Derive trend and volatility codes from their label columns, or from the combined code if a column is missing.

    With ``fall_back_by_row``, the fallback applies to any row with an unknown label, and volatility tries the
    low-volatility probability before the combined code.
    """
    combined = when(col("regime_code_1d").between(0, 3), col("regime_code_1d"))
    trend = [(combined >= 2).cast("int")]
    volatility = [1 - combined % 2]
    if fall_back_by_row and "vol_prob_low_1d" in columns:
        volatility.insert(0, (col("vol_prob_low_1d") < 0.5).cast("int"))
    if "trend_regime_1d" in columns:
        label = upper("trend_regime_1d")
        trend.insert(0, when(label.contains("BEAR"), 0).when(label.contains("BULL"), 1))
    if "vol_regime_1d" in columns:
        label = upper("vol_regime_1d")
        volatility.insert(
            0, when(label.contains("HIGH"), 1).when(label.contains("LOW"), 0)
        )
    codes = {"trend_code": trend, "vol_code": volatility}
    return {
        name: coalesce(*sources) if fall_back_by_row else sources[0]
        for name, sources in codes.items()
    }


def with_regime_codes(
    trades: DataFrame,
    cutpoints: Cutpoints | None = None,
    fall_back_by_row: bool = False,
) -> DataFrame:
    """Add the ``CODES`` columns, propagating null inputs. Cutpoints are computed from ``trades`` unless provided.

    Scoring sets ``fall_back_by_row`` so that rows with an unknown daily label are still encoded where possible.
    """
    cutpoints = cutpoints or find_cutpoints(trades)
    rate = col("funding_rate")
    band = cutpoints.funding_band
    lead_uptrend = (col("lead_trend_slope") > 0).cast("int")
    lead_high_vol = (cutpoints.tercile("lead_vol_level") == 2).cast("int")
    base_codes = {
        **_daily_codes(trades.columns, fall_back_by_row),
        "funding_code": (rate >= band).cast("int") - (rate <= -band).cast("int"),
        "oi_code": cutpoints.tercile(cutpoints.open_interest_column) - 1,
        **{code: cutpoints.tercile(name) for code, name in TERCILE_CODES.items()},
        "lead_risk_code": 2 * lead_uptrend + lead_high_vol,
    }
    derived_codes = {
        "risk_on": "int(regime_up) * int(lead_risk_code = 2)",
        **REGIME_SETS,
    }
    return (
        _with_inputs(trades)
        .withColumns(base_codes)
        .withColumns({name: expr(sql) for name, sql in derived_codes.items()})
    )


def state_counts(
    encoded_trades: DataFrame, regime_cols: Sequence[str] = (*CODES, *STORED_REGIMES)
) -> DataFrame:
    """Return the trade count and share for each state of each regime column, including unknown states."""
    states = encoded_trades.selectExpr(
        *(f"int({name}) AS {name}" for name in regime_cols)
    )
    return (
        states.unpivot([], list(regime_cols), "regime_name", "state")
        .groupBy("regime_name", "state")
        .count()
        .select(
            "regime_name",
            state_label("state").alias("regime_state"),
            col("count").alias("n_trades"),
            (
                col("count") / F.sum("count").over(Window.partitionBy("regime_name"))
            ).alias("trade_share"),
        )
    )
