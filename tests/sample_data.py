"""Small synthetic versions of all ten tables, with a much higher rate of edge cases than real data.

All symbols, prices and exchange API responses are fictitious, and the malformed text is intentional.
"""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from candlemill.sources.signals import SIGNAL_FEATURES
from candlemill.sources.tables import TRADE_FEATURES

END = pd.Timestamp("2024-06-05", tz="UTC")
STEP = pd.Timedelta(minutes=5)
# Per symbol: (days of sparse early history, number of consecutive bars that follow).
HISTORY_SIZES = {
    "ELUVUSD": (420, 4800),
    "KORVUSD": (90, 1500),
    "AAAUSD": (40, 2400),
    "BBBUSD": (30, 1800),
    "007": (30, 1500),
    "c/d usd": (25, 1500),
    "UNLISTEDUSD": (12, 300),
    "FLATUSD": (35, 400),
    "ONEBARUSD": (0, 1),
}
WATCH_LIST = (
    "ELUVUSD",
    "eluvusd # again",
    "\tKORVUSD\r",
    "AAAUSD perpetual",
    "BBBUSD#note",
    "007",
    "C/D",
    "FLATUSD",
    "",
    "   ",
    "# ONEBARUSD",
    "GOODUSD",
    "MIXEDUSD",
    "BADTIMEUSD",
    "ZEROUSD",
    "SHORTUSD",
    "EMPTYUSD",
    "NOFILEUSD",
)
HEADER = "open_time,open,high,low,close,volume,turnover"
CSV_FILES = {
    "GOODUSD.csv": (
        f"{HEADER},open_interest,funding_rate",
        "1704067500000,2,3,1,2.5,10,25,100,0.0001",
        "1704067200000,1,2,0.5,2,n/a,20,,1e-4",
        "1704067200000,1,2,0.5,2,5,20",
        "1500000000000,1,2,0.5,0,5,20,1,2,surplus",
    ),
    "goodusd.CSV": (HEADER, "2024-01-01 00:00:00,1,1,1,1,1,1"),
    "mixedusd.csv": (
        " close ,open_time,volume,turnover,low,high,open,close\r",
        "1.5,02/01/2024 10:05,1,1,1,2,1,9\r",
        " \r",
        ".5,2024-01-02T12:10:00+02:00,NaN,inf,1d,0x10,1e40",
        "+2.,2024-01-02 10:15:00Z",
    ),
    "BADTIMEUSD.csv": (
        HEADER,
        "31/02/2024 10:00,1,1,1,1,1,1",
        "2024-01-02,1,1,1,1,1,1",
        "17040672000000,1,1,1,1,1,1",
    ),
    "ZEROUSD.csv": (
        HEADER,
        "2024-01-02 10:00:00,1,1,1,0,1,1",
        "2024-01-02 10:05:00,1,1,1,,1,1",
    ),
    "SHORTUSD.csv": (
        "open_time,Open,high,low,close,volume",
        "2024-01-02 10:00:00,1,1,1,1,1",
    ),
    "EMPTYUSD.csv": (HEADER,),
    "AAAUSD.csv": (HEADER, "2024-01-02 10:00:00,1,1,1,1,1,1"),
    "NOFILEUSD.csv.bak": (HEADER, "2024-01-02 10:00:00,1,1,1,1,1,1"),
}
EXIT_REASONS = (
    "sl",
    "immediate_sl",
    "tp_final",
    "trail",
    "time",
    " Take Profit ",
    "MAX_HOLD stop",
    "manual",
    "",
    None,
)


def _inject_invalid_values(rng, values, fraction=0.02):
    """Return a copy of the values with a random fraction replaced by null, NaN or infinity."""
    values = np.array(values)
    draws = rng.random(len(values)) / fraction
    values[draws < 0.2] = np.inf
    values[draws < 0.1] = np.nan
    return pd.arrays.ArrowExtensionArray(
        pa.array(values, mask=(draws >= 0.2) & (draws < 1))
    )


def _sample_choices(rng, choices, n, dtype):
    return pd.array(
        [choices[index] for index in rng.integers(len(choices), size=n)], dtype
    )


def _generate_bar_history(rng, symbol, sparse_days, n_dense):
    dense_ts = END - STEP * np.arange(n_dense)[::-1]
    if n_dense > 1000:
        dense_ts = np.delete(dense_ts, slice(500, 540))
        dense_ts[::401] += pd.Timedelta(seconds=37)
    sparse_ts = [
        dense_ts[0].floor("D") - pd.Timedelta(hours=8 * n + 72)
        for n in range(3 * sparse_days, 0, -1)
    ]
    n = len(sparse_ts) + len(dense_ts)
    log_returns = (
        rng.normal(0.0002, 0.002, n)
        + np.repeat(rng.normal(0, 0.0007, n // 30 + 1), 30)[:n]
    )
    if sparse_days > 415:
        # Simulate a brief bear market with a crash and a recovery after the long moving average has warmed up.
        log_returns[3 * 402 : 3 * 405] -= 0.05
        log_returns[3 * 412 : 3 * 415] += 0.05
    volume = np.round(rng.lognormal(7, 0.8, n))
    halted = slice(None) if symbol == "FLATUSD" else slice(n - 200, n - 170)
    log_returns[halted], volume[halted] = 0, 0
    close = np.round(100 * np.exp(log_returns.cumsum()), 2)
    open_ = np.append(close[0], close[:-1])
    wick = np.round(rng.exponential(0.08, n), 2) * (volume > 0)
    rates = np.repeat(rng.choice([0.0001, 0.0001, 0.0005, -0.0003], n // 96 + 1), 96)[
        :n
    ]
    return pd.DataFrame({"symbol": symbol, "ts": [*sparse_ts, *dense_ts]}).assign(
        open=open_,
        high=np.fmax(open_, close) + wick,
        low=np.fmin(open_, close) - wick,
        close=close,
        volume=volume,
        turnover=volume * close,
        open_interest=(
            np.nan
            if symbol == "007"
            else np.round(1e5 * np.exp(np.roll(log_returns, 7).cumsum()))
        ),
        funding_rate=np.where(
            {"007": False, "AAAUSD": np.arange(n) % 700 == 300}.get(symbol, True),
            rates,
            np.nan,
        ),
    )


def bars(rng):
    """Generate bars with corrections, late arrivals and skew: duplicates of one bar make up a third of the table."""
    originals = pd.concat(
        [
            _generate_bar_history(rng, symbol, *sizes)
            for symbol, sizes in HISTORY_SIZES.items()
        ],
        ignore_index=True,
    )
    corrections = originals.sample(300, random_state=1).assign(
        volume=lambda df: df.volume * 2
    )
    raw_bars = pd.concat(
        [originals, corrections, originals.iloc[[3000] * (len(originals) // 2)]],
        ignore_index=True,
    )
    delay = pd.to_timedelta(
        rng.choice([0, 1, 40], len(raw_bars), p=[0.98, 0.01, 0.01]), "D"
    )
    raw_bars = raw_bars.iloc[np.argsort(raw_bars.ts + delay, kind="stable")]
    raw_bars = raw_bars.astype(
        dict.fromkeys(("open", "high", "low", "close", "funding_rate"), "float32")
    )
    invalid_fractions = {
        "open": 0.0002,
        "high": 0.0002,
        "volume": 0.0002,
        "open_interest": 0.01,
        "funding_rate": 0.01,
    }
    for name, fraction in invalid_fractions.items():
        raw_bars[name] = _inject_invalid_values(rng, raw_bars[name], fraction)
    return (
        raw_bars.reset_index(drop=True)
        .reset_index(names="bar_id")
        .sample(frac=1, random_state=2)
    )


def signals(rng, bars_df):
    """Generate signals on and between bars, before and after each history, in bursts, and for symbols without bars."""
    sorted_bars = bars_df.drop_duplicates(["symbol", "ts"]).sort_values("ts")
    boundary_bars = pd.concat(
        [sorted_bars.groupby("symbol").head(1), sorted_bars.groupby("symbol").tail(2)]
    )
    shifted = [
        boundary_bars.assign(ts=boundary_bars.ts + pd.Timedelta(days=days))
        for days in (0, -50, 1)
    ]
    sampled_bars = sorted_bars.sample(700, random_state=3)
    unaligned = sampled_bars[:40].assign(
        ts=sampled_bars.ts[:40] + pd.Timedelta(seconds=61)
    )
    unmatched = sampled_bars[:12].assign(symbol=["eluvusd", " AAAUSD", "GHOSTUSD"] * 4)
    base_df = pd.concat(
        [sampled_bars, unaligned, unmatched, *shifted, sampled_bars.iloc[[5] * 60]],
        ignore_index=True,
    )
    n = len(base_df)
    close = base_df.close.astype(float)
    features = {
        name: _inject_invalid_values(rng, np.round(rng.normal(0.3, 1, n), 2))
        for name in SIGNAL_FEATURES
    }
    return pd.DataFrame(
        {"signal_id": rng.permutation(n), "symbol": base_df.symbol, "ts": base_df.ts}
    ).assign(
        side=_sample_choices(
            rng, ("short", "SHORT", "long", "long", None), n, "string"
        ),
        entry=close * rng.choice([1, 1.01, 0], n, p=[0.97, 0.02, 0.01]),
        atr=_inject_invalid_values(
            rng,
            close
            * rng.choice(
                [0.002, 0.006, 0.05, 1e-7, 0], n, p=[0.4, 0.4, 0.16, 0.02, 0.02]
            ),
        ),
        break_level=_inject_invalid_values(
            rng, np.round(close * rng.normal(0.99, 0.02, n), 2)
        ),
        break_len=_sample_choices(rng, (20, 55, None), n, "Int32"),
        pullback_type=_sample_choices(rng, ("retest", "boom_stall", None), n, "string"),
        entry_rule=_sample_choices(
            rng, ("stall_break", "ema_cross", 'it\'s "odd"'), n, "string"
        ),
        vol_spike=_sample_choices(rng, (True, False, None), n, "boolean"),
        **features
        | {"rs_pct": _inject_invalid_values(rng, np.round(rng.uniform(40, 100, n)))},
    )


def trades(rng, signals_df, n=2600):
    """Generate trades whose PnL correlates with their signal's relative strength, so models have a pattern to learn."""
    base_df = signals_df.sample(n, replace=True, random_state=4, ignore_index=True)
    strength = base_df.rs_pct.to_numpy(float, na_value=np.nan)
    pnl_r = np.round(
        rng.normal((np.nan_to_num(strength, nan=70, posinf=70) - 70) / 15, 1.5), 2
    )
    entry_ts = base_df.ts.mask(rng.random(n) < 0.01)
    exit_ts = (base_df.ts + pd.to_timedelta(rng.integers(-2, 72, n), "h")).mask(
        rng.random(n) < 0.01
    )
    price_levels = {
        name: base_df.entry * rng.choice([0.98, 1, 1.05], n)
        for name in ("exit_price", "sl", "tp")
    }
    features = {
        name: _inject_invalid_values(rng, np.round(rng.normal(0.3, 1, n), 2))
        for name in TRADE_FEATURES
    }
    features |= {
        "rs_pct": base_df.rs_pct,
        "crowded_long": rng.choice([0.0, 1.0], n),
        "est_leverage": 1.0,
    }
    features["bench_vol_level"] = _inject_invalid_values(rng, rng.random(n), 0.97)
    trades_df = pd.DataFrame({"trade_id": rng.permutation(n)}).assign(
        variant=["lone", "lone", *rng.choice(["hot", "hot", "b", "c", "Z z"], n - 2)],
        symbol=base_df.symbol,
        entry_ts=entry_ts,
        exit_ts=exit_ts.mask(rng.random(n) < 0.01, pd.Timestamp(0, tz="UTC")),
        side=base_df.side,
        entry=_inject_invalid_values(
            rng, base_df.entry * rng.choice([1, 1.002, 0.998], n)
        ),
        qty=rng.choice([1.5, 20, -1], n),
        **{
            name: _inject_invalid_values(rng, prices)
            for name, prices in price_levels.items()
        },
        exit_reason=_sample_choices(rng, EXIT_REASONS, n, "string"),
        atr_at_entry=base_df.atr,
        fees=0.5,
        pnl=_inject_invalid_values(rng, pnl_r * 10),
        pnl_r=_inject_invalid_values(rng, pnl_r),
        **{
            name: _inject_invalid_values(rng, rng.exponential(2, n))
            for name in ("mae_over_atr", "mfe_over_atr")
        },
        win=pd.Series(_sample_choices(rng, (0, 1, None), n, "Int32")).where(
            rng.random(n) < 0.05, 1 * (pnl_r > 0)
        ),
        exit_final=_sample_choices(rng, (0, 1, 2, 7, None), n, "Int32"),
        **base_df[["pullback_type", "entry_rule", "break_len"]],
        regime_up=_sample_choices(rng, (True, True, False, None), n, "boolean"),
        markov_state_4h=_sample_choices(rng, (0, 1, None), n, "Int32"),
        trend_regime_1d=_sample_choices(
            rng, ("BULL", "bear", "sideways", None), n, "string"
        ),
        vol_regime_1d=_sample_choices(
            rng, ("LOW_VOL", "HIGH_VOL", "UNKNOWN", None), n, "string"
        ),
        regime_code_1d=_sample_choices(rng, (0, 1, 2, 3, None), n, "Int32"),
        crowd_side=_sample_choices(rng, (-1, 0, 1, None), n, "Int32"),
        **features,
    )
    return pd.concat([trades_df, trades_df[:30], trades_df.iloc[[40] * (n // 2)]])


def scores(rng, trades_df):
    """Generate scores with ties, exact zeros and ones, duplicates, and rows with no matching trade."""
    scored_trades = (
        trades_df.drop_duplicates("trade_id")
        .dropna(subset="entry_ts")
        .iloc[100:]
        .reset_index(drop=True)
    )
    n = len(scored_trades)
    target = (scored_trades.pnl_r.to_numpy(float, na_value=np.nan) >= 0.5).astype(
        "int32"
    )
    scores_df = scored_trades[["trade_id", "entry_ts"]].assign(
        trade_id=scored_trades.trade_id.mask(
            scored_trades.index < 20, scored_trades.trade_id + 10**6
        ),
        target=target,
        pnl_r=scored_trades.pnl_r,
        risk_on=_sample_choices(rng, (0, 1, None), n, "Int32"),
        p_linear=_inject_invalid_values(
            rng, 1 / (1 + np.exp(-rng.normal(target - 0.2, 1.5)))
        ),
        p_trees=_inject_invalid_values(
            rng, np.round(np.clip(rng.normal(0.4 + 0.2 * target, 0.25), 0, 1), 2)
        ),
    )
    return pd.concat([scores_df, scores_df[:50]])


def predictions(rng, signals_df, n=1200):
    base_df = signals_df.sample(n, replace=True, random_state=5, ignore_index=True)
    ts = base_df.ts - pd.to_timedelta(rng.choice([0, 0, 130, 600, 900, -300], n), "s")
    predictions_df = pd.DataFrame({"sym": base_df.symbol, "ts": ts}).mask(
        rng.random((n, 2)) < 0.02
    )
    return predictions_df.assign(
        meta_p=_inject_invalid_values(rng, rng.uniform(-0.1, 1.1, n))
    )


def settlements(rng):
    symbol_hours = [
        (symbol, hour)
        for symbol in (*list(HISTORY_SIZES)[:4], "aaausd")
        for hour in range(0, 1200, 8)
    ]
    df = pd.DataFrame(symbol_hours, columns=["symbol", "hour"]).sample(
        900, replace=True, random_state=6, ignore_index=True
    )
    offset_seconds = 3600 * df.pop("hour") - rng.choice([0, 0, 0, 3], len(df))
    rates = _inject_invalid_values(
        rng, rng.choice([0.0001, 0.0001, 0.0003, -0.0002], len(df))
    )
    return df.assign(
        funding_ts=END - pd.to_timedelta(offset_seconds, "s"), funding_rate=rates
    )


def pages():
    def make_response(entries, code=0):
        return json.dumps(
            {
                "retCode": code,
                "retMsg": "too many" if code else "OK",
                "result": {"list": entries},
            }
        )

    def to_epoch_ms(step):
        return str((END + step * STEP).value // 10**6)

    def make_candles(steps, close):
        return [
            [to_epoch_ms(step), "1", "2", "0.5", close, "10", "15"] for step in steps
        ]

    edge_case_candles = [
        ["soon", "1"],
        [to_epoch_ms(9), "x", "NaN", "", "1e400"],
        *make_candles([9, 8, 8], "7"),
    ]
    responses = [
        ("AAAUSD", "kline", make_response(make_candles(range(3, -3, -1), "1.5"))),
        ("AAAUSD", "kline", make_response(make_candles(range(5, 1, -1), "1.6"))),
        ("AAAUSD", "kline", make_response(edge_case_candles)),
        ("AAAUSD", "kline", make_response(make_candles([20], "9"), code=10006)),
        ("AAAUSD", "kline", make_response(make_candles([21, 22], "9"))[:-1]),
        ("AAAUSD", "kline", None),
        (
            "AAAUSD",
            "open_interest",
            make_response(
                [
                    {"openInterest": f"{n}.5", "timestamp": to_epoch_ms(n // 2)}
                    for n in range(6)
                ]
            ),
        ),
        ("BBBUSD", "kline", make_response([])),
        ("NEWUSD", "kline", make_response(make_candles([1, 0], "3"))),
    ]
    df = pd.DataFrame(responses, columns=["symbol", "endpoint", "body"])
    return df.assign(fetched_at=END).reset_index(names="page_id")


def instruments():
    launch_seconds = int(pd.Timestamp("2024-05-30").timestamp())
    snapshots = [
        ("ELUVUSD", "linear", 1),
        ("eluvusd", "inverse", launch_seconds),
        ("KORVUSD", "linear", launch_seconds * 10**3 + 7),
        ("AAAUSD", None, launch_seconds * 10**6 + 1999),
        ("BBBUSD", "linear", launch_seconds * 10**9 + 1999999),
        ("007", "linear", launch_seconds),
        ("007", "linear", None),
        ("FLATUSD", "linear", 0),
    ]
    symbol, category, launch_time = zip(*snapshots, strict=True)
    df = pd.DataFrame(
        {
            "symbol": symbol,
            "category": category,
            "launch_time": pd.array(launch_time, "Int64"),
        }
    )
    return df.reset_index(names="snapshot_id")


def write_tables(output_dir: Path) -> None:
    rng = np.random.default_rng(11)
    bars_df = bars(rng)
    signals_df = signals(rng, bars_df)
    trades_df = trades(rng, signals_df)
    csv_lines = [
        (name, line_no, text)
        for name, lines in CSV_FILES.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    tables = {
        "bars": bars_df,
        "signals": signals_df,
        "trades": trades_df,
        "oof_scores": scores(rng, trades_df),
        "predictions": predictions(rng, signals_df),
        "funding_settlements": settlements(rng).reset_index(names="settlement_id"),
        "api_pages": pages(),
        "instruments": instruments(),
        "symbol_list": pd.DataFrame({"line_text": WATCH_LIST}).reset_index(
            names="line_id"
        ),
        "raw_csv_lines": pd.DataFrame(
            csv_lines, columns=["file_name", "line_no", "line_text"]
        ),
    }
    for name, df in tables.items():
        arrow_table = pa.Table.from_pandas(
            df, preserve_index=False
        ).replace_schema_metadata()
        pq.write_table(
            arrow_table, output_dir / f"{name}.parquet", coerce_timestamps="us"
        )
