"""Reference implementations for technical indicators and market context features."""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd

from tests.expected import series
from tests.expected.series import (
    BENCH,
    LEAD,
    as_of,
    atr,
    mask_non_finite,
    per_symbol,
    resample_bars,
    exponential_smooth,
    symbol_bars,
)

TIMEFRAME_FREQS = {"15m": "15min", "1h": "1h", "4h": "4h"}


def bar_ema_atr(tables):
    def compute(bars):
        atr_values = atr(bars)
        ranges = {
            "true_range": series.true_range(bars),
            "atr": atr_values,
            "atr_warm": atr_values[13:],
        }
        return pd.DataFrame(
            ranges
            | {
                "ema_9": exponential_smooth(bars.close, 2 / 10),
                "ema_21": exponential_smooth(bars.close, 2 / 22),
            }
        )

    return per_symbol(tables, compute)


def _compute_per_timeframe(tables, names, compute):
    def compute_timeframe(name):
        return per_symbol(
            tables, lambda bars: compute(resample_bars(bars, TIMEFRAME_FREQS[name]))
        ).assign(timeframe=name)

    return pd.concat(map(compute_timeframe, names), ignore_index=True)


def _oscillators(bars):
    avg_gain, avg_loss = (
        exponential_smooth((sign * bars.close.diff()).clip(lower=0), 1 / 14)
        for sign in (1, -1)
    )
    up = bars.high.diff()[1:]
    down = -bars.low.diff()[1:]
    plus_dm, minus_dm = (
        exponential_smooth(a.where((a > b) & (a > 0), 0), 1 / 14)
        for a, b in ((up, down), (down, up))
    )
    dx = (100 * (plus_dm - minus_dm).abs() / (plus_dm + minus_dm)).where(
        (plus_dm > 0) & (minus_dm > 0)
    )
    rsi = (100 * avg_gain / (avg_gain + avg_loss)).where(avg_loss > 0)
    return pd.DataFrame(
        {"atr": atr(bars), "rsi": rsi, "adx": exponential_smooth(dx, 1 / 14)}
    )


def atr_rsi_adx_timeframes(tables):
    return _compute_per_timeframe(
        tables,
        TIMEFRAME_FREQS,
        lambda bars: _oscillators(bars).assign(rsi=lambda df: df.rsi.bfill()),
    )


def _macd(close, slope_periods):
    line = (exponential_smooth(close, 2 / 13) - exponential_smooth(close, 2 / 27))[25:]
    signal = exponential_smooth(line, 2 / 10)[8:]
    components = {
        "line": line,
        "signal": signal,
        "hist": line - signal,
        "slope": (line - signal).diff(slope_periods),
    }
    return pd.DataFrame(components).reindex(close.index)


def macd_timeframes(tables):
    return _compute_per_timeframe(
        tables, ["1h", "4h"], lambda bars: _macd(bars.close, 3).add_prefix("macd_")
    )


def closed_period_features(tables):
    def compute_lagged_features(bars, freq):
        resampled = resample_bars(bars, freq)
        features = _oscillators(resampled).assign(
            macd_hist=_macd(resampled.close, 1)["hist"]
        )
        return series.align_to_period(features.shift(), bars.index, freq).add_suffix(
            f"_{freq}"
        )

    return per_symbol(
        tables,
        lambda bars: compute_lagged_features(bars, "1h").join(
            compute_lagged_features(bars, "4h")
        ),
    )


def entry_quality(bars):
    channel = series.align_to_period(
        resample_bars(bars, "D").high.rolling(20).max().shift(), bars.index, "D"
    )
    times = bars.index.to_series()
    price_range = bars.high.rolling(12).max() - bars.low.rolling(12).min()
    return pd.DataFrame(
        {
            "days_since_prev_break": (times - times.where(bars.high >= channel).ffill())
            / pd.Timedelta(days=1),
            "consolidation_range_atr": mask_non_finite(
                price_range / series.hourly_atr_per_bar(bars)
            ),
            "prior_1d_ret": bars.close.pct_change(288),
            "rv_3d": series.rolling_std(np.log(bars.close).diff(), 864),
        }
    )


def entry_quality_panel(tables):
    return per_symbol(tables, entry_quality)


def volatility_features(tables):
    def compute(bars):
        result = pd.DataFrame(index=bars.index)
        for freq in ("1h", "4h"):
            volatility = np.sqrt(20) * series.rolling_std(
                np.log(resample_bars(bars, freq).close).diff(), 20
            )
            result[f"asset_vol_{freq}"] = series.align_to_period(
                volatility, bars.index, freq
            )
        ma_gap = bars.close - series.rolling_apply(bars.close, 288, 288, np.mean)
        result["gap_from_1d_ma"] = mask_non_finite(
            ma_gap / series.hourly_atr_per_bar(bars)
        )
        return result.assign(
            congestion=series.rolling_std(bars.close.pct_change(), 864)
        )

    return per_symbol(tables, compute)


@cache
def market_sentiment_index(tables):
    aligned_bars = [
        bars[bars.index == bars.index.floor("5min")]
        for bars in symbol_bars(tables).values()
    ]
    times = pd.concat(aligned_bars).index
    grid = pd.date_range(
        times.min().floor("D"),
        times.max().floor("D") + pd.Timedelta("23:55:00"),
        freq="5min",
    )
    symbol_features = []
    for bars in aligned_bars:
        reindexed = bars.reindex(grid)
        features = {"funding": bars.funding_rate}
        for horizon, periods in (("1h", 12), ("1d", 288)):
            volume = np.convolve(
                np.append(np.full(periods - 1, np.nan), reindexed.volume),
                np.ones(periods),
                "valid",
            )
            features[f"rets_{horizon}"] = (
                reindexed.close / reindexed.close.shift(periods) - 1
            )
            features[f"oi_chg_{horizon}"] = reindexed.open_interest.diff(periods) / (
                volume + 1e-9
            )
        symbol_features.append(
            mask_non_finite(pd.DataFrame(features, index=bars.index))
        )
    market = pd.concat(symbol_features).groupby(level=0).mean().reindex(grid)
    funding = series.rolling_apply(
        market.pop("funding"), 288, 144, lambda v: v[0] + (v - v[0]).mean()
    )
    panel = pd.DataFrame(
        {
            f"sent_{name}_z": series.z_score(values, 2016, 288)
            for name, values in market.items()
        }
    )
    panel = panel.assign(
        sent_funding_mean_1d=funding,
        sent_funding_z_1d=series.z_score(funding, 2016, 288),
    )
    score_expr = "0.5 * sent_rets_1d_z + 0.25 * sent_rets_1h_z + 0.15 * sent_oi_chg_1d_z + 0.1 * sent_funding_z_1d"
    return panel.assign(
        sent_beta_risk_on=np.tanh(panel.fillna(0).eval(score_expr))
    ).reset_index(names="ts")


def level_and_slope(bars, median_days, need):
    daily_bars = resample_bars(bars, "D")
    relative_atr = atr(daily_bars, 20) / daily_bars.close
    vol_level = relative_atr / (
        series.rolling_apply(relative_atr, median_days, need, np.median) + 1e-12
    )
    ma_spread = series.rolling_apply(
        daily_bars.close, 20, 20, np.mean
    ) - series.rolling_apply(daily_bars.close, 50, 50, np.mean)
    return pd.DataFrame({"vol_level": vol_level, "trend_slope": ma_spread.diff()})


def daily_vol_trend(tables):
    return per_symbol(
        tables, lambda bars: level_and_slope(bars, len(bars), 50).shift(), "bar_day"
    )


def daily_trend_regime(tables):
    def compute(bars):
        daily_bars = resample_bars(bars, "D")
        tma = daily_bars.close.rolling(200).mean().rolling(200).mean()
        daily_atr = atr(daily_bars, 20)
        direction = (daily_bars.close > tma + 2 * daily_atr).astype(float) - (
            daily_bars.close < tma - 2 * daily_atr
        )
        regime = (
            direction.where(direction != 0)
            .ffill()
            .bfill()
            .map({1.0: "BULL", -1.0: "BEAR"})
        )
        return pd.DataFrame({"tma": tma, "atr": daily_atr, "trend_regime": regime})

    return per_symbol(tables, compute, "bar_day")


def benchmark_context(tables):
    signals = tables["signals"]
    parts = [signals.signal_id]
    for prefix, symbol in (("lead_", LEAD), ("bench_", BENCH)):
        bars = symbol_bars(tables)[symbol]
        per_bar = {
            "funding_rate": bars.funding_rate.ffill(),
            "oi_z_7d": series.z_score(bars.open_interest, 2016, 288),
        }
        for features in (
            level_and_slope(bars, len(bars), 50).shift(),
            pd.DataFrame(per_bar),
        ):
            parts.append(as_of(features, signals.ts).add_prefix(prefix))
    return pd.concat(parts, axis=1)


def benchmark_macd_context(tables):
    signals = tables["signals"]
    macd = {}
    for freq in ("1h", "4h"):
        period_end_macd = _macd(
            resample_bars(symbol_bars(tables)[BENCH], freq, by_end=True).close, 1
        )
        valid_ts = signals.ts[
            (signals.ts <= period_end_macd.index.max())
            & (signals.ts == signals.ts.dt.floor("5min"))
        ]
        macd[freq] = as_of(period_end_macd, valid_ts).reindex(signals.index)
    both_positive = ((macd["4h"]["line"] > 0) & (macd["4h"]["hist"] > 0)).astype(int)
    result = macd["4h"].add_prefix("bench_").add_suffix("_4h")
    return result.assign(
        signal_id=signals.signal_id,
        bench_slope_1h=macd["1h"].slope,
        bench_both_pos_4h=both_positive,
    )


def regime_and_calendar_gate(tables):
    signals = tables["signals"]
    close = resample_bars(symbol_bars(tables)[BENCH], "4h").close
    macd_line = exponential_smooth(close, 2 / 13) - exponential_smooth(close, 2 / 27)
    histogram = macd_line - exponential_smooth(macd_line, 2 / 10)
    result = as_of(
        pd.DataFrame({"hist": histogram, "slope": histogram.diff()}), signals.ts
    )
    reasons = {
        "not_trade_week": signals.ts.dt.isocalendar().week.astype(int) % 2 == 0,
        "flatten_now": (signals.ts.dt.day_name() == "Friday")
        & (signals.ts.dt.strftime("%H:%M") >= "23:55"),
        "regime_down": result["hist"] <= 0,
        "regime_slope_down": result.slope < 0,
    }
    reason = np.select(list(reasons.values()), list(reasons), "ok")
    return result.assign(
        signal_id=signals.signal_id, regime_up=~reasons["regime_down"], reason=reason
    )


def signal_feature_panel(tables):
    signals = tables["signals"]
    join_keys = ["symbol", "ts"]
    panel = signals[["signal_id", *join_keys, "break_level"]].merge(
        tables.sql("clean_bars")[[*join_keys, "close"]], on=join_keys
    )
    per_bar = [
        tables.sql(name)
        for name in ("open_interest_features", "funding_crowding_features")
    ]
    for features in (
        *per_bar,
        volatility_features(tables),
        tables.sql("volume_spikes")[[*join_keys, "vol_mult"]],
    ):
        panel = panel.merge(features, on=join_keys)
    for features in (atr_rsi_adx_timeframes(tables), macd_timeframes(tables)):
        for timeframe, rows in features.set_index(join_keys).groupby("timeframe"):
            columns = rows.drop(columns="timeframe").add_suffix(f"_{timeframe}")
            panel = panel.assign(
                period=panel.ts.dt.floor(TIMEFRAME_FREQS[timeframe])
            ).join(columns, on=["symbol", "period"])
    panel = panel.merge(market_sentiment_index(tables), on="ts", how="left")
    panel = panel.merge(benchmark_context(tables), on="signal_id").merge(
        benchmark_macd_context(tables), on="signal_id"
    )
    panel["atr_pct"] = panel.atr_1h / panel.close
    panel["break_dist_atr"] = mask_non_finite(
        (panel.close - panel.break_level) / panel.atr_1h
    )
    panel = panel.drop(
        columns=[
            *join_keys,
            "break_level",
            "close",
            "period",
            "atr_15m",
            "atr_4h",
            "adx_15m",
            "adx_4h",
        ]
    )
    return (
        signals[["signal_id"]]
        .assign(has_bar=signals.signal_id.isin(panel.signal_id))
        .merge(panel, how="left")
    )
