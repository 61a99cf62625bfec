"""Point-in-time feature assembly: rebuild each signal's model inputs as of decision time.

Unlike the research panel, which reads whole periods, this module uses only completed hourly, 4-hour and daily
periods, and only closed trades. Regime-switching models and cutpoints are fitted on data before a cutoff date.
Signals on or after that date therefore have no look-ahead bias, and later data never changes an earlier row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from candlemill.functions.expressions import derive
from candlemill.functions.times import CALENDAR_FEATURES, CLOCK_FEATURES, parse_instant
from candlemill.market.benchmarks import Benchmarks, macd_context, market_context
from candlemill.market.frozen_regimes import FROZEN_AT, FrozenRegimes, benchmark_periods
from candlemill.market.live_features import own_features
from candlemill.market.strength import join_strength, relative_strength
from candlemill.modelling.replay import match_nearest_trades, with_replayed_features
from candlemill.operators.asof import lookup_asof
from candlemill.operators.dedupe import keep_last
from candlemill.operators.resample import days_of
from candlemill.operators.series import Series
from candlemill.research.regime_codes import (
    CODES,
    Cutpoints,
    find_cutpoints,
    with_regime_codes,
)
from candlemill.research.sequence import WIN_RATES, win_rates
from candlemill.session import checkpoint, run_concurrently
from candlemill.sources.columns import add_missing_columns
from candlemill.sources.signals import SIGNAL_FEATURES, SIGNAL_TYPES
from candlemill.sources.tables import HAS_EXIT_TIME, TRADE_FEATURES

# Inputs to both model types: signal features for the filter, trade features for the cross-validated models.
FEATURES = tuple(dict.fromkeys((*TRADE_FEATURES, *SIGNAL_FEATURES)))
REGIME_INPUTS = (
    "regime_up",
    "markov_state_4h",
    "trend_regime_1d",
    "vol_regime_1d",
    "regime_code_1d",
    "crowd_side",
)
ONLINE_ONLY_FEATURES = ("markov_prob_up_4h", "vol_prob_low_1d", *WIN_RATES)
TIME_FEATURES = CLOCK_FEATURES | CALENDAR_FEATURES
SIGNAL_METADATA_TYPES = {
    name: dtype for name, dtype in SIGNAL_TYPES.items() if name not in FEATURES
}
DERIVED_FEATURE_EXPRS = {
    "break_dist_atr": "try_divide(close - break_level, atr_1h)",
    **{
        f"bench_macd_{component}_4h": f"bench_{component}_4h"
        for component in ("hist", "line", "slope")
    },
    **TIME_FEATURES,
}


def _lagged_relative_strength(signal_keys: DataFrame, bars: Series) -> DataFrame:
    days = signal_keys.selectExpr("symbol", "to_date(ts) AS bar_day").distinct()
    return join_strength(
        signal_keys, relative_strength(days_of(bars)), days, lag_days=1
    ).select("symbol", "ts", "rs_pct")


def _recent_win_rates_asof(signal_keys: DataFrame, trades: DataFrame) -> DataFrame:
    closed_trades = trades.filter(f"{HAS_EXIT_TIME} AND exit_ts > entry_ts")
    rates = win_rates(closed_trades, [], "exit_ts", include_own=True).withColumnRenamed(
        "exit_ts", "ts"
    )
    return lookup_asof(
        signal_keys,
        checkpoint(keep_last(rates, ["ts"], "place").drop("place", "trade_id")),
        [],
    )


def _join_feature_tables(
    signals: DataFrame, feature_tables: Sequence[DataFrame]
) -> DataFrame:
    """Left-join feature tables on ``ts`` or ``(symbol, ts)``, filling nulls from the signal's own features."""
    features, *remaining_tables = feature_tables
    for table in remaining_tables:
        features = features.join(
            table, [key for key in ("symbol", "ts") if key in table.columns], "left"
        )
    fallback_columns = [name for name in FEATURES if name in signals.columns]
    return (
        add_missing_columns(signals, SIGNAL_METADATA_TYPES)
        .select(*SIGNAL_METADATA_TYPES, struct(*fallback_columns).alias("own"))
        .join(features, ["symbol", "ts"], "left")
        .transform(derive, **DERIVED_FEATURE_EXPRS)
        .transform(
            derive,
            **{name: f"coalesce({name}, own.{name})" for name in fallback_columns},
        )
    )


def assemble_features(
    signals: DataFrame,
    bars: Series,
    trades: DataFrame,
    benchmarks: Benchmarks = Benchmarks(),
    frozen_at: str = FROZEN_AT,
    cutpoints: Cutpoints | None = None,
    daily_regimes: DataFrame | None = None,
) -> DataFrame:
    """Return one row per signal with all signal and trade features, regimes, recent win rates and regime codes.

    Values are coalesced in priority order: the signal's stored training row (``trade_id``), features computed from
    ``bars`` and the deduplicated ``trades``, then the signal itself. If not provided, ``cutpoints`` and the
    benchmark's ``daily_regimes`` are fitted on data before ``frozen_at``.
    """
    signal_keys = checkpoint(signals.select("symbol", "ts").distinct())
    benchmark_bars = benchmarks.bars_of(bars)

    def compute_regime_features() -> DataFrame:
        regime_model = FrozenRegimes.fit(benchmark_bars, benchmarks.bench, frozen_at)
        return regime_model.context(
            signal_keys,
            benchmark_periods(benchmark_bars, benchmarks.bench),
            daily_regimes,
        )

    thresholds, matches, *feature_tables = run_concurrently(
        signals.sparkSession,
        [
            lambda: cutpoints
            or find_cutpoints(
                trades.filter(col("entry_ts") < parse_instant(frozen_at))
            ),
            lambda: checkpoint(match_nearest_trades(signals, trades)),
            lambda: checkpoint(own_features(signal_keys, bars)),
            lambda: checkpoint(_lagged_relative_strength(signal_keys, bars)),
            lambda: checkpoint(_recent_win_rates_asof(signal_keys, trades)),
            lambda: checkpoint(compute_regime_features()),
            lambda: checkpoint(market_context(signal_keys, benchmark_bars, benchmarks)),
            lambda: checkpoint(
                macd_context(
                    signal_keys, benchmark_bars.unpack(), benchmarks, however_old=True
                )
            ),
        ],
    )
    replayed = with_replayed_features(
        _join_feature_tables(signals, feature_tables),
        matches,
        trades,
        (*TRADE_FEATURES, *REGIME_INPUTS),
    )
    columns = (
        *SIGNAL_METADATA_TYPES,
        "trade_id",
        *FEATURES,
        *TIME_FEATURES,
        *REGIME_INPUTS,
        *ONLINE_ONLY_FEATURES,
        *CODES,
    )
    return with_regime_codes(replayed, thresholds, fall_back_by_row=True).select(
        *columns
    )
