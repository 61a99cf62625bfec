"""Backfill missing features of stored trades. A finite stored value is never overwritten.

Features are computed once per distinct symbol and timestamp among trades with missing values, then joined back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, upper

from candlemill.functions.numeric import finite_or_null, nullify_non_finite
from candlemill.functions.times import BAR, floor_time
from candlemill.market import funding, positioning
from candlemill.market.benchmarks import Benchmarks
from candlemill.market.entry_quality import entry_quality_features
from candlemill.market.regimes import volatility_and_trend
from candlemill.operators.asof import lookup_asof
from candlemill.operators.history import with_daily_history, compute_indicators
from candlemill.operators.resample import days_of
from candlemill.operators.series import Series
from candlemill.session import checkpoint
from candlemill.sources.columns import add_missing_columns
from candlemill.sources.tables import ENTRY_QUALITY_FEATURES

SYMBOL_FUNDING_COLUMNS = ("funding_rate", "funding_z_7d", "funding_rollsum_3d")
MARKET_FUNDING_COLUMNS = ("lead_funding_rate", "bench_funding_rate")
FUNDING_COLUMNS = (
    "funding_rate",
    "funding_abs",
    "funding_z_7d",
    "funding_rollsum_3d",
    "funding_oi_div",
    *MARKET_FUNDING_COLUMNS,
)
MARKET_STATE_COLUMNS = (
    "lead_vol_level",
    "lead_trend_slope",
    "bench_vol_level",
    "bench_trend_slope",
)
CONTEXT_COLUMNS = (*MARKET_STATE_COLUMNS, "est_leverage")

# Maps each join key of a lookup table to the expression that derives it from a trade.
JoinKeys = Mapping[str, Column]


def fill_missing(trades: DataFrame, fill_values: Mapping[str, Column]) -> DataFrame:
    """Apply ``fill_values`` wherever a column is null, non-finite or absent."""
    with_all_columns = add_missing_columns(trades, dict.fromkeys(fill_values, "double"))
    return with_all_columns.withColumns(
        {
            name: coalesce(finite_or_null(name), value)
            for name, value in fill_values.items()
        }
    )


def _keys_with_missing_values(
    trades: DataFrame, columns: Sequence[str], join_keys: JoinKeys
) -> DataFrame:
    """Return the non-null join keys of trades with a missing value in any of ``columns``."""
    normalised = nullify_non_finite(
        add_missing_columns(trades, dict.fromkeys(columns, "double"))
    )
    incomplete_trades = normalised.filter(
        " OR ".join(f"{name} IS NULL" for name in columns)
    )
    return incomplete_trades.select(
        *(expr.alias(name) for name, expr in join_keys.items())
    ).dropna()


def _fill_from_lookup(
    trades: DataFrame, lookup: DataFrame, join_keys: JoinKeys
) -> DataFrame:
    """Fill missing values from a lookup table, which must be unique on the ``join_keys`` it contains."""
    prefixed_lookup = lookup.toDF(*(f"_found_{name}" for name in lookup.columns))
    join_conditions = [
        expr == col(f"_found_{name}")
        for name, expr in join_keys.items()
        if name in lookup.columns
    ]
    fill_values = {
        name: col(f"_found_{name}") for name in lookup.columns if name not in join_keys
    }
    return fill_missing(
        trades.join(prefixed_lookup, join_conditions, "left"), fill_values
    ).drop(*prefixed_lookup.columns)


def with_funding(
    trades: DataFrame, settlements: DataFrame, benchmarks: Benchmarks = Benchmarks()
) -> DataFrame:
    """Backfill ``FUNDING_COLUMNS`` from sparse settlements, as of the entry time floored to 5 minutes."""
    join_keys = {"symbol": upper("symbol"), "ts": floor_time("entry_ts", BAR)}
    rate_changes = checkpoint(funding.rate_changes(settlements))
    symbol_funding = funding.funding_at(
        _keys_with_missing_values(trades, SYMBOL_FUNDING_COLUMNS, join_keys).distinct(),
        rate_changes,
    )
    benchmark_rates = benchmarks.rows_of(rate_changes).withColumnRenamed(
        "rate", "funding_rate"
    )
    market_funding = lookup_asof(
        benchmarks.lookups(
            _keys_with_missing_values(trades, MARKET_FUNDING_COLUMNS, join_keys)
        ),
        benchmark_rates,
        ["symbol"],
    )

    oi_zscore = finite_or_null("oi_z_7d") if "oi_z_7d" in trades.columns else lit(None)
    derived_features = {
        "funding_abs": F.abs("funding_rate"),
        "funding_oi_div": col("funding_z_7d") * oi_zscore,
    }
    return fill_missing(
        _fill_from_lookup(
            _fill_from_lookup(trades, symbol_funding, join_keys),
            benchmarks.side_by_side(market_funding),
            join_keys,
        ),
        derived_features,
    )


def with_context(
    trades: DataFrame, bars: Series, benchmarks: Benchmarks = Benchmarks()
) -> DataFrame:
    """Backfill ``CONTEXT_COLUMNS``: benchmarks from the full entry day, leverage from the symbol's latest bar."""
    join_keys = {"symbol": col("symbol"), "ts": col("entry_ts")}
    symbol_leverage = compute_indicators(
        bars,
        positioning.leverage(),
        at=_keys_with_missing_values(trades, ["est_leverage"], join_keys),
    ).drop("oi_notional")
    market_state = with_daily_history(
        benchmarks.rows_of(days_of(bars)),
        volatility_and_trend(median_days=365, need=60, delay=0),
        at=benchmarks.lookups(
            _keys_with_missing_values(trades, MARKET_STATE_COLUMNS, join_keys)
        ),
    )
    return _fill_from_lookup(
        _fill_from_lookup(trades, symbol_leverage, join_keys),
        benchmarks.side_by_side(market_state),
        join_keys,
    )


def with_entry_quality(trades: DataFrame, bars: Series) -> DataFrame:
    """Backfill the entry-quality features from the symbol's latest bar at or before the entry."""
    join_keys = {"symbol": col("symbol"), "ts": col("entry_ts")}
    return _fill_from_lookup(
        trades,
        entry_quality_features(
            bars, _keys_with_missing_values(trades, ENTRY_QUALITY_FEATURES, join_keys)
        ),
        join_keys,
    )


def count_filled_cells(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> dict[str, int]:
    """Return the increase in each column's count of finite values after backfilling."""
    with_all_columns = add_missing_columns(before, dict.fromkeys(columns, "double"))
    signed_rows = with_all_columns.select(lit(-1).alias("sign"), *columns).union(
        after.select(lit(1), *columns)
    )
    delta_exprs = [
        f"coalesce(sum(sign) FILTER (WHERE {name} IS NOT NULL), 0) AS {name}"
        for name in columns
    ]
    return nullify_non_finite(signed_rows).selectExpr(*delta_exprs).first().asDict()
