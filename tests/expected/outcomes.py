"""Reference implementations for trade exits, symbol locks and backtests, simulated bar by bar."""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from functools import cache, partial
from itertools import product

import numpy as np
import pandas as pd

from tests.expected import entries, market, performance
from tests.expected.series import hourly_atr_per_bar, symbol_bars

FEE = 0.00055
COOLDOWN = pd.Timedelta(minutes=240)
EXIT_GRID = list(product((20, 25), (8, 12), (72, 0)))
TRADE_COLUMNS = [
    "signal_id",
    "trade_no",
    "symbol",
    "entry_ts",
    "exit_ts",
    "entry_price",
    "exit_price",
    "exit_reason",
    "atr_at_entry",
    "qty",
    "pnl",
    "pnl_r",
    "equity",
]


@cache
def _bars_by_symbol(tables):
    with_atr = {
        symbol: bars.assign(atr_1h=hourly_atr_per_bar(bars))
        for symbol, bars in symbol_bars(tables).items()
    }
    return {
        symbol: list(bars.reset_index().itertuples())
        for symbol, bars in with_atr.items()
    }


@dataclass
class Position:
    """A position opened at a signal's entry bar."""

    bars: list
    start: int
    price: float
    sign: int
    atr: float

    @classmethod
    def open(cls, tables, signal, use_hourly_atr=False):
        bars = _bars_by_symbol(tables).get(signal.symbol, [])
        start = bisect_left(bars, signal.ts, key=lambda bar: bar.ts)
        if start == len(bars):
            return None
        price = 1.002 * (
            signal.entry if bars[start].ts == signal.ts else bars[start].close
        )
        sign = -1 if str(signal.side).lower() == "short" else 1
        return cls(
            bars,
            start,
            price,
            sign,
            bars[start].atr_1h if use_hourly_atr else signal.atr,
        )

    @property
    def entry_ts(self):
        return self.bars[self.start].ts

    @property
    def tradable(self):
        return self.atr > 0 and self.price > 0 and self.atr / self.price >= 0.0001

    def level(self, atr_multiple):
        return self.price + self.sign * atr_multiple * self.atr

    def follow(
        self, sl=2.0, tp=8.0, hours=72, quote=1.0, trail_mode=None, levels_at=None
    ):
        """Simulate the position and return its exit details as a dict, or None if it is untradable or never exits."""
        if not self.tradable:
            return None
        stop = self.level(-sl)
        target = self.level(tp)
        first_target = self.level(5)
        deadline = self.entry_ts + pd.Timedelta(hours=hours)
        sign = self.sign
        stop_distance = self.price - levels_at(self.start)[0] if levels_at else 0
        risk = stop_distance if stop_distance > 0.0001 * self.price else sl * self.atr
        tp1_ts = None
        extreme = -np.inf
        mae = 0.0
        mfe = 0.0
        for index in range(self.start, len(self.bars)):
            bar, exit_event = self.bars[index], None
            best, worst = (quote * price for price in (bar.high, bar.low)[::sign])
            stop, target = levels_at(index) if levels_at else (stop, target)
            if index == self.start:
                exit_event = (
                    ("immediate_sl", stop) if sign * worst <= sign * stop else None
                )
            else:
                mae = max(mae, sign * (self.price - worst) / self.atr)
                mfe = max(mfe, sign * (best - self.price) / self.atr)
                extreme = max(extreme, sign * best)
                trailing_stop = (
                    sign * extreme if trail_mode == "extreme" else bar.close
                ) - sign * self.atr
                if sign * worst <= sign * stop:
                    exit_event = ("sl", stop)
                elif sign * best >= sign * target:
                    exit_event = ("tp_final", target)
                elif (
                    trail_mode and tp1_ts is None and sign * best >= sign * first_target
                ):
                    tp1_ts = bar.ts
                    stop = self.price if trail_mode == "extreme" else stop
                elif (
                    tp1_ts is not None
                    and trail_mode != "off"
                    and sign * worst <= sign * trailing_stop
                ):
                    exit_event = ("trail", trailing_stop)
                elif hours and bar.ts >= deadline:
                    exit_event = ("time", quote * bar.close)
                if exit_event is None and index == len(self.bars) - 1:
                    exit_event = ("time", quote * bar.close)
            if exit_event:
                reason, price = exit_event
                fill = price if tp1_ts is None else (price + first_target) / 2
                pnl = sign * (fill - self.price) - FEE * (
                    self.price + (self.price if index == self.start else fill)
                )
                return {
                    "entry_ts": self.entry_ts,
                    "entry_price": self.price,
                    "sl_mult": sl,
                    "tp1_ts": tp1_ts,
                    "exit_ts": bar.ts,
                    "exit_price": price,
                    "exit_reason": reason,
                    "pnl_per_unit": pnl,
                    "risk": risk,
                    "pnl_r": pnl / risk,
                    "mae_over_atr": mae,
                    "mfe_over_atr": mfe,
                }
        return None


def _open_positions(tables):
    positions = (
        (signal, Position.open(tables, signal))
        for signal in tables["signals"].itertuples()
    )
    return [(signal, position) for signal, position in positions if position]


def _labels_to_frame(labelled, columns):
    rows = [
        {"signal_id": signal.signal_id, **extra, **label}
        for signal, extra, label in labelled
        if label
    ]
    return pd.DataFrame(
        rows, columns=["signal_id", "exit_ts", "exit_price", "exit_reason", *columns]
    )


def label_first_touch(tables):
    labelled = [
        (signal, {}, position.follow()) for signal, position in _open_positions(tables)
    ]
    return _labels_to_frame(
        labelled, ["entry_ts", "entry_price", "pnl_r", "mae_over_atr", "mfe_over_atr"]
    )


def label_partial_trail(tables):
    cases = product(_open_positions(tables), ("close", "extreme"))
    labelled = [
        (signal, {"trail_mode": mode}, position.follow(trail_mode=mode))
        for (signal, position), mode in cases
    ]
    return _labels_to_frame(labelled, ["trail_mode", "tp1_ts", "pnl_r"])


def _scaled_multiples(signal):
    if signal.bench_macd_hist_4h < 0:
        return 2 * 1.15, 8 * 0.85
    if signal.bench_macd_hist_4h > 0 and signal.bench_macd_line_4h > 0:
        return 2 * 0.9, 8 * 1.15
    return 2, 8


def label_dynamic_exits(tables):
    labelled = []
    for signal, position in _open_positions(tables):
        sl, tp = _scaled_multiples(signal)
        label = position.follow(
            sl, tp, hours=0, quote=1.0005 if position.sign < 0 else 0.9995
        )
        labelled.append((signal, {"tp_mult": tp}, label))
    return _labels_to_frame(labelled, ["sl_mult", "tp_mult", "pnl_r"])


def _anchored_vwap(tables, signal, position):
    """Return a long position's anchor timestamp and its symbol's anchored VWAP at each bar (NaN before the anchor)."""
    bars = symbol_bars(tables)[signal.symbol]
    lookback = bars[position.entry_ts - pd.Timedelta(days=40) : position.entry_ts]
    crossovers = lookback.index[
        (lookback.close >= signal.break_level)
        & (lookback.close.shift() < signal.break_level)
    ]
    anchor_ts = [
        *crossovers[:1],
        *lookback.index[lookback.high >= signal.break_level][:1],
        position.entry_ts,
    ][0]
    window = bars.loc[anchor_ts:, ["high", "low", "close", "volume"]]
    typical_price = (window.high + window.low + window.close) / 3
    cum_volume = window.volume.cumsum()
    vwap = ((typical_price * window.volume).cumsum() / cum_volume).where(
        cum_volume > 0, typical_price
    )
    return anchor_ts, np.append(np.full(len(bars) - len(window), np.nan), vwap)


def _long_positions(tables):
    return [
        (signal, position)
        for signal, position in _open_positions(tables)
        if position.sign > 0
    ]


def breakout_anchor_vwap(tables):
    rows = []
    for signal, position in _long_positions(tables):
        anchor_ts, vwap = _anchored_vwap(tables, signal, position)
        rows.append(
            (signal.signal_id, position.entry_ts, anchor_ts, vwap[position.start])
        )
    return pd.DataFrame(rows, columns=["signal_id", "entry_ts", "anchor_ts", "vwap"])


def _simulate_vwap_exit(tables, mode, signal, position):
    if position.sign < 0:
        return position.follow()
    _, vwap = _anchored_vwap(tables, signal, position)

    def levels_at(index):
        price = vwap[index if mode == "dynamic" else position.start]
        entry = position.price
        return min(price - 2 * position.atr, entry - 1e-8), max(
            price + 8 * position.atr, entry + 1e-8
        )

    label = position.follow(levels_at=levels_at)
    return label and label | {
        "vwap_mode": mode,
        "initial_stop": levels_at(position.start)[0],
    }


def label_vwap_exits(tables):
    cases = product(_long_positions(tables), ("static", "dynamic"))
    labelled = [
        (signal, {}, _simulate_vwap_exit(tables, mode, signal, position))
        for (signal, position), mode in cases
    ]
    return _labels_to_frame(labelled, ["vwap_mode", "initial_stop", "pnl_per_unit"])


def _make_exit_simulator(**settings):
    return lambda signal, position: position.follow(**settings)


def _evaluate_signals(tables, signals, use_hourly_atr, simulate_exit):
    """Yield ``(signal, position, reason, trade)`` for each signal in chronological order.

    ``trade`` is the trade the signal opened, the earlier trade whose lock blocks it, or None.
    """
    last_trades = {}
    for signal in signals.sort_values(["ts", "symbol", "signal_id"]).itertuples():
        position = Position.open(tables, signal, use_hourly_atr)
        last_trade = last_trades.get(signal.symbol)
        if position is None:
            yield signal, None, "no_bar", None
        elif last_trade and position.entry_ts < last_trade["entry_ts"] + pd.Timedelta(
            hours=2
        ):
            yield signal, position, "dedup_entry", None
        elif last_trade and position.entry_ts < last_trade["exit_ts"] + COOLDOWN:
            yield signal, position, (
                "in_position"
                if position.entry_ts < last_trade["exit_ts"]
                else "cooldown"
            ), last_trade
        elif not position.tradable:
            yield signal, position, (
                "atr_too_small" if position.atr > 0 else "atr_invalid"
            ), None
        elif trade := simulate_exit(signal, position):
            last_trades[signal.symbol] = trade
            yield signal, position, "ok", trade
        else:
            yield signal, position, "no_later_bar", None


def signal_lock_decisions(tables):
    rows = [
        (
            signal.signal_id,
            signal.symbol,
            position and position.entry_ts,
            reason,
            trade and trade["exit_ts"],
        )
        for signal, position, reason, trade in _evaluate_signals(
            tables, tables["signals"], False, _make_exit_simulator()
        )
    ]
    decisions = pd.DataFrame(
        rows, columns=["signal_id", "symbol", "entry_ts", "reason", "open_until"]
    )
    return decisions.assign(lock_until=decisions.open_until + COOLDOWN)


def lock_timeline(tables):
    locks = (
        signal_lock_decisions(tables)
        .dropna(subset="open_until")
        .drop(columns="signal_id")
    )
    events = np.where(locks.reason == "ok", "lock_set", "skipped")
    return locks.rename(columns={"entry_ts": "ts"}).assign(event=events)


def simulate_trades(tables, signals, simulate_exit=_make_exit_simulator()):
    if signals.empty:
        return pd.DataFrame()
    signals = signals if "signal_id" in signals else signals.assign(signal_id=0)
    trades, equity = [], 2000
    for signal, position, reason, trade in _evaluate_signals(
        tables, signals[~(signals.rs_pct < 70)], True, simulate_exit
    ):
        if reason == "ok":
            qty = min(
                100 * getattr(signal, "size_mult", 1) / trade["risk"],
                5000 / position.price,
            )
            equity += trade["pnl_per_unit"] * qty
            sizing = {
                "atr_at_entry": position.atr,
                "qty": qty,
                "pnl": trade["pnl_per_unit"] * qty,
                "equity": equity,
            }
            trades.append(
                signal._asdict() | trade | sizing | {"trade_no": len(trades) + 1}
            )
    return pd.DataFrame(trades)


def signals_to_trades_run(tables):
    return simulate_trades(tables, tables["signals"]).reindex(columns=TRADE_COLUMNS)


def gated_trades_run(tables):
    signals = (
        tables["signals"]
        .merge(tables.sql("signal_gate_and_size"))
        .merge(market.regime_and_calendar_gate(tables))
    )
    return simulate_trades(
        tables, signals[signals.regime_up & (signals.gate_all == "ok")]
    ).reindex(columns=TRADE_COLUMNS)


def scan_to_kpi_run(tables):
    group_keys = ["symbol", "pullback_type", "entry_rule"]
    trades = simulate_trades(tables, entries.short_signals(tables)).reindex(
        columns=[*group_keys, "pnl", "pnl_r"]
    )
    return trades.groupby(group_keys, as_index=False).agg(
        n_trades=("pnl", "size"),
        win_rate_pct=("pnl", lambda pnl: 100 * (pnl > 0).mean()),
        profit_factor=("pnl", performance.profit_factor),
        avg_pnl=("pnl", "mean"),
        median_pnl=("pnl", "median"),
        avg_pnl_r=("pnl_r", "mean"),
        median_pnl_r=("pnl_r", "median"),
    )


def _sweep(tables, signal_sets):
    rows = []
    for (entry_params, signals), (sl_tenths, tp_mult, hours) in product(
        signal_sets, EXIT_GRID
    ):
        trades = simulate_trades(
            tables,
            signals,
            _make_exit_simulator(sl=sl_tenths / 10, tp=tp_mult, hours=hours),
        )
        if not trades.empty:
            exit_params = {
                "sl_tenths": sl_tenths,
                "tp_mult": tp_mult,
                "limit_hours": hours,
            }
            rows.append(entry_params | exit_params | performance.measures(trades))
    return pd.DataFrame(rows).drop(
        columns=["cagr", "mar", "daily_sharpe", "min_block_sharpe"], errors="ignore"
    )


def short_sweep_without_ranks(tables):
    param_grid = [
        dict(zip(entries.SETTING_FIELDS[:5], values[:5], strict=True))
        for values in entries.FAMILIES["breakdown"]
    ]
    return _sweep(
        tables,
        [
            (params, entries.short_signals(tables, *params.values()))
            for params in param_grid
        ],
    )


def long_sweep_without_ranks(tables):
    return _sweep(tables, [({}, entries.scan_long_signals(tables))])


def exit_style_sweep(tables):
    simulators = {
        "": _make_exit_simulator(),
        "_scaled": lambda signal, position: position.follow(*_scaled_multiples(signal)),
        **{
            f"_take0.5at5_trail1{mode}": _make_exit_simulator(trail_mode=mode)
            for mode in ("close", "extreme", "off")
        },
        **{
            f"_vwap-{mode}": partial(_simulate_vwap_exit, tables, mode)
            for mode in ("static", "dynamic")
        },
    }
    backtests = {
        f"sl2_tp8_hours72{style}": simulate_trades(
            tables, tables["signals"], simulate_exit
        )
        for style, simulate_exit in simulators.items()
    }
    return performance.leaderboard(backtests.items())


def policy_sweep(tables):
    signals = (
        tables["signals"]
        .merge(tables.sql("signal_gate_and_size"))
        .assign(gate_none="ok")
    )
    rows = []
    for gate, block_down, slope_filter in product(
        ("none", "all", "scoped"), (False, True), (False, True)
    ):
        blocked = (block_down & (signals.bench_macd_hist_4h <= 0)) | (
            slope_filter & (signals.bench_macd_slope_4h < 0)
        )
        trades = simulate_trades(
            tables, signals[(signals[f"gate_{gate}"] == "ok") & ~blocked]
        )
        if trades.empty:
            continue
        pnl = trades.pnl
        risk_on = trades.pnl[trades.risk_on]
        risk_off = trades.pnl[~trades.risk_on]
        peak = pnl.cumsum().cummax()
        drawdown = (pnl.cumsum() / peak - 1).where(peak != 0, 0).min()
        rows.append(
            {
                "gate": gate,
                "block_down": block_down,
                "slope_filter": slope_filter,
                "n_trades": len(pnl),
            }
            | {
                "total_pnl": pnl.sum(),
                "win_rate": (pnl > 0).mean(),
                "tail_p05": pnl.quantile(0.05),
            }
            | {
                "pnl_risk_on": risk_on.sum(),
                "pnl_risk_off": risk_off.sum(),
                "bad_regime_damage": risk_off[risk_off < 0].sum(),
            }
            | {
                "max_drawdown": drawdown,
                "utility": risk_on.sum()
                + 2 * min(risk_off.sum(), 0)
                + min(drawdown, 0),
            }
        )
    return pd.DataFrame(rows)
