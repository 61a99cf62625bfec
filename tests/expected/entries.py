"""Reference implementations for entry signal detection."""

from __future__ import annotations

from functools import cache
from itertools import product

import numpy as np
import pandas as pd

from tests.expected import series
from tests.expected.series import resample_bars, exponential_smooth, symbol_bars

SETTING_FIELDS = (
    "boom_bars",
    "stall_bars",
    "boom_permille",
    "stall_max",
    "entry_rule",
    "funding_min_tenths",
)
FAMILIES = {
    "breakdown": list(
        product((48, 72), (12, 24), (15, 20), (2, 3), ("stall_break", "ema_cross"), [0])
    ),
    "lower_high": list(
        product((144, 288), (24, 48), (20, 30), (3, 4), ["stall_break"], [0])
    ),
    "funding_fade": list(product((48, 96), [12], [15], [3], ["stall_break"], (15, 20))),
}
SIGNAL_COOLDOWN = pd.Timedelta(minutes=120)


@cache
def _entry_indicators(tables, symbol):
    bars = symbol_bars(tables)[symbol]
    ema_bearish = exponential_smooth(bars.close, 2 / 10) < exponential_smooth(
        bars.close, 2 / 22
    )
    funding_z = series.z_score(bars.funding_rate.ffill(), 288, 72, 1e-9).fillna(0)
    return series.atr(bars).to_numpy(), ema_bearish.to_numpy(), funding_z.to_numpy()


def _short_candidates(tables, symbol, boom, stall, permille, stall_max, rule):
    bars = symbol_bars(tables)[symbol]
    close = bars.close.tolist()
    high = bars.high.tolist()
    low = bars.low.tolist()
    atr, ema_bearish, funding_z = _entry_indicators(tables, symbol)
    for i in range(boom + stall, len(bars)):
        stall_start = i - stall
        if (
            close[stall_start] / close[stall_start - boom] - 1 < permille / 1000
            or atr[stall_start] <= 0
        ):
            continue
        break_level = min(low[stall_start:i])
        triggered = (
            close[i] < break_level
            if rule == "stall_break"
            else ema_bearish[i] and not ema_bearish[i - 1]
        )
        if (
            triggered
            and (max(high[stall_start:i]) - break_level) / atr[stall_start] <= stall_max
        ):
            features = {
                "entry": close[i],
                "atr": atr[i],
                "break_level": break_level,
                "funding_z": funding_z[i],
            }
            yield {
                "symbol": symbol,
                "ts": bars.index[i],
                "bar": i,
                "entry_rule": rule,
                **features,
            }


def boom_stall_candidates(tables):
    cases = product(symbol_bars(tables), ("stall_break", "ema_cross"))
    rows = [
        row
        for symbol, rule in cases
        for row in _short_candidates(tables, symbol, 48, 12, 15, 3, rule)
    ]
    return pd.DataFrame(rows).drop(columns="bar", errors="ignore")


@cache
def _ranked_strength(tables):
    """Return daily relative strength by symbol, filtered to usable symbols and percentile-ranked among them."""
    usable_symbols = set(
        tables.sql("symbol_universe").query("status == 'usable'").symbol
    )
    rows = tables.sql("relative_strength_daily")
    rows = rows[rows.symbol.str.upper().isin(usable_symbols)]
    by_day = rows.groupby("bar_day").ret_7d
    n = by_day.transform("count")
    rows = rows.assign(
        rs_pct=100 * (n - by_day.rank(ascending=False)) / (n - 1).clip(lower=1)
    )
    return dict(
        list(rows.sort_values("bar_day").set_index("bar_day").groupby("symbol"))
    )


def _enforce_min_gap(rows, column, gap):
    accepted = []
    for row in rows:
        if not accepted or row[column] >= accepted[-1][column] + gap:
            accepted.append(row)
    return accepted


@cache
def short_signals(
    tables,
    boom=48,
    stall=12,
    permille=15,
    stall_max=3,
    rule="stall_break",
    funding_tenths=0,
):
    signals = []
    for symbol, strength in _ranked_strength(tables).items():
        if strength.usd_vol_med_24h.max() < 100_000:
            continue
        use_funding_filter = (
            funding_tenths and symbol_bars(tables)[symbol].funding_rate.notna().any()
        )
        rows = [
            row
            | {
                "rs_pct": strength.rs_pct.asof(row["ts"]),
                "side": "short",
                "pullback_type": "boom_stall",
            }
            for row in _short_candidates(
                tables, symbol, boom, stall, permille, stall_max, rule
            )
            if not use_funding_filter or row["funding_z"] > funding_tenths / 10
        ]
        signals += _enforce_min_gap(
            _enforce_min_gap(
                [row for row in rows if not row["rs_pct"] < 70], "bar", stall
            ),
            "ts",
            SIGNAL_COOLDOWN,
        )
    return pd.DataFrame(signals).drop(columns="bar", errors="ignore")


def scan_short_signals(tables):
    return short_signals(tables)


def entry_variant_signals(tables):
    columns = ["symbol", "ts", "entry", "break_level"]
    rows = [
        {"family": family, **dict(zip(SETTING_FIELDS, params, strict=True)), **signal}
        for family, param_grid in FAMILIES.items()
        for params in param_grid
        for signal in short_signals(tables, *params).filter(columns).to_dict("records")
    ]
    return pd.DataFrame(rows)


@cache
def breakout_retest_candidates(tables):
    rows = []
    for symbol, bars in symbol_bars(tables).items():
        daily_bars = resample_bars(bars, "D")
        channel = daily_bars.high.rolling(20).max().shift()
        levels = series.align_to_period(
            channel[daily_bars.close > channel].shift(freq="D"), bars.index, "D"
        ).to_numpy()
        close, high, low, volume = (
            bars[name].to_numpy() for name in ("close", "high", "low", "volume")
        )
        atr = series.hourly_atr_per_bar(bars).to_numpy()
        for i in np.flatnonzero(close > levels):
            volume_history = volume[max(i - 8639, 0) : i + 1]
            retest_window = slice(max(i - 287, 0), i + 1)
            is_volume_spike = (
                len(volume_history) >= 864
                and 0 < 2 * np.median(volume_history) <= volume[i]
            )
            retested = (
                (low[retest_window] <= levels[i] * 1.003)
                & (high[retest_window] >= levels[i] * 0.997)
            ).any()
            if is_volume_spike and retested and atr[i] / close[i] >= 0.0001:
                rows.append((symbol, bars.index[i], close[i], atr[i], levels[i]))
    return pd.DataFrame(rows, columns=["symbol", "ts", "entry", "atr", "break_level"])


def scan_long_signals(tables):
    signals = []
    candidates = breakout_retest_candidates(tables)
    for symbol, strength in _ranked_strength(tables).items():
        rows = [
            row | {"rs_pct": strength.rs_pct.asof(row["ts"])}
            for row in candidates[candidates.symbol == symbol].to_dict("records")
            if strength.usd_vol_med_24h.asof(row["ts"]) >= 100_000
        ]
        signals += _enforce_min_gap(
            [row for row in rows if row["rs_pct"] >= 70], "ts", SIGNAL_COOLDOWN
        )
    return pd.DataFrame(signals).assign(
        side="long", pullback_type="retest", break_len=20
    )
