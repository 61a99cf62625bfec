"""Reference implementations of the features computed for stored trades."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tests.expected import series
from tests.expected.market import entry_quality, level_and_slope
from tests.expected.series import BENCH, LEAD, as_of, symbol_bars


def _trades_in_entry_order(tables):
    trades = tables["trades"].drop_duplicates("trade_id").dropna(subset="entry_ts")
    return trades.sort_values(["entry_ts", "trade_id"], ignore_index=True)


def recent_win_rates(tables):
    trades = _trades_in_entry_order(tables)
    wins = (trades.pnl_r > 0).astype(float).groupby(trades.variant)
    return trades[["trade_id", "variant"]].assign(
        win_rate_20=wins.transform(
            lambda is_win: is_win.rolling(20, min_periods=1).mean().shift()
        ),
        win_rate_50=wins.transform(
            lambda is_win: is_win.rolling(50, min_periods=1).mean().shift()
        ),
        win_rate_ewm=wins.transform(
            lambda is_win: series.exponential_smooth(
                is_win, 1 - 0.5 ** (1 / 20)
            ).shift()
        ),
    )


def trades_funding_enrich(tables):
    settlements = (
        tables["funding_settlements"]
        .dropna(subset="funding_rate")
        .sort_values(["funding_ts", "settlement_id"])
    )
    by_symbol = settlements.groupby(settlements.symbol.str.upper())
    rates = {
        symbol: (rows.funding_ts.to_numpy(), rows.funding_rate.to_numpy())
        for symbol, rows in by_symbol
    }
    week_offsets = np.arange(-2015, 1) * np.timedelta64(5, "m")

    def get_trailing_week_rates(symbol, ts):
        times, values = rates.get(symbol, (np.array([], "datetime64[ns]"), []))
        return np.append(np.nan, values)[
            np.searchsorted(
                times, ts.floor("5min").to_datetime64() + week_offsets, "right"
            )
        ]

    trades, rows = _trades_in_entry_order(tables), []
    for trade in trades.itertuples():
        window = get_trailing_week_rates(trade.symbol.upper(), trade.entry_ts)
        non_null = window[~np.isnan(window)]
        z_score = sum_3d = np.nan
        if len(non_null) >= 288:
            z_score = (
                0
                if non_null.min() == non_null.max()
                else (non_null[-1] - non_null.mean()) / (non_null.std() + 1e-12)
            )
            sum_3d = non_null[-864:].sum()
        rows.append(
            (
                window[-1],
                z_score,
                sum_3d,
                *(
                    get_trailing_week_rates(symbol, trade.entry_ts)[-1]
                    for symbol in (LEAD, BENCH)
                ),
            )
        )
    columns = [
        "funding_rate",
        "funding_z_7d",
        "funding_rollsum_3d",
        "lead_funding_rate",
        "bench_funding_rate",
    ]
    filled = trades[["trade_id", *columns]].fillna(pd.DataFrame(rows, columns=columns))
    divergence = trades.funding_oi_div.fillna(filled.funding_z_7d * trades.oi_z_7d)
    return filled.assign(
        funding_abs=filled.funding_rate.abs(), funding_oi_div=divergence
    )


def _features_at_entry_bar(tables, trades, compute):
    bars_by_symbol = symbol_bars(tables)
    features = [
        as_of(compute(bars), trades.entry_ts[trades.symbol == symbol])
        for symbol, bars in bars_by_symbol.items()
    ]
    return pd.concat(features).reindex(trades.index)


def trades_context_backfill(tables):
    def estimate_leverage(bars):
        notional = bars.open_interest * bars.close
        return (
            notional / (series.rolling_apply(notional, 288, 12, np.mean) + 1e-9)
        ).to_frame("est_leverage")

    trades = _trades_in_entry_order(tables)
    computed = _features_at_entry_bar(tables, trades, estimate_leverage)
    for prefix, symbol in (("lead_", LEAD), ("bench_", BENCH)):
        daily_features = level_and_slope(symbol_bars(tables)[symbol], 365, 60)
        computed = computed.join(
            as_of(daily_features, trades.entry_ts).add_prefix(prefix)
        )
    return trades[["trade_id", *computed]].fillna(computed)


def trades_entry_quality_fill(tables):
    trades = _trades_in_entry_order(tables)
    computed = _features_at_entry_bar(tables, trades, entry_quality)
    return trades[["trade_id", *computed]].fillna(computed)
