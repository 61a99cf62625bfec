"""Row-by-row reference implementations of the stateful streaming queries."""

from __future__ import annotations

import pandas as pd

from tests.expected.series import atr, exponential_smooth

COOLDOWN = pd.Timedelta(minutes=240)


def _compute_averages(bars):
    emas = {
        "ema_9": exponential_smooth(bars.close, 2 / 10),
        "ema_21": exponential_smooth(bars.close, 2 / 22),
    }
    return bars[["symbol", "ts"]].assign(n_seen=bars.index + 1, **emas, atr=atr(bars))


def stream_ema_state(tables):
    complete_bars = tables["bars"].dropna(
        subset=["open", "high", "low", "close", "volume"]
    )
    accepted = {}
    for bar in complete_bars.sort_values("bar_id").itertuples():
        history = accepted.setdefault(bar.symbol, [])
        if not history or bar.ts > history[-1].ts:
            history.append(bar)
    return pd.concat(
        [_compute_averages(pd.DataFrame(bars)) for bars in accepted.values()],
        ignore_index=True,
    )


def stream_signal_cooldown(tables):
    last_accepted_ts, rows = {}, []
    for signal in tables["signals"].sort_values("signal_id").itertuples():
        if (
            signal.symbol not in last_accepted_ts
            or signal.ts - last_accepted_ts[signal.symbol] >= COOLDOWN
        ):
            last_accepted_ts[signal.symbol], decision = signal.ts, "kept"
        else:
            decision = (
                "cooldown" if signal.ts >= last_accepted_ts[signal.symbol] else "late"
            )
        rows.append(
            (
                signal.signal_id,
                signal.symbol,
                signal.ts,
                decision,
                last_accepted_ts[signal.symbol] + COOLDOWN,
            )
        )
    return pd.DataFrame(
        rows, columns=["signal_id", "symbol", "ts", "decision", "lock_until"]
    )
