"""Property checks for estimates, samples and fitted models, which have no single correct result. Each takes the result."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pandas as pd

from tests.expected import entries, market, outcomes, series
from tests.frames import assert_same_rows

# Accuracy is only checked for models trained on at least this many rows.
MIN_ROWS_FOR_MODEL_CHECKS = 2000
REGIME_SETS = ["risk_on", "s1", "s2", "s3", "s4", "s5", "s6"]
OUTCOME_COLUMNS = ["symbol", "ts", "pnl_r"]
VOLATILITY_STATES = list(
    product(("mean", "sd", "stay"), (("up", "calm"), ("down", "wild")))
)


def _auc(target, score):
    positives = target.sum()
    return (score.rank()[target == 1].mean() - (positives + 1) / 2) / (
        len(target) - positives
    )


def _within_rank_error(estimate, values, quantile):
    ordered, last = np.sort(values), len(values) - 1
    low = max(math.floor(last * (quantile - 0.01)) - 1, 0)
    high = min(math.ceil(last * (quantile + 0.01)) + 1, last)
    return ordered[low] <= estimate <= ordered[high]


def lake_slice_manifest(result, tables):
    bars = tables["bars"]
    start = pd.Timestamp("2024-01-01")
    end = pd.Timestamp("2024-06-01")
    ts_in_range = bars.ts.where((bars.ts >= start) & (bars.ts < end)).groupby(
        bars.symbol
    )
    expected = ts_in_range.agg(n_rows="count", first_ts="min", last_ts="max").assign(
        start_ts=start, end_ts=end
    )
    assert_same_rows(result.drop(columns="checksum"), expected.reset_index())
    checksums = result.checksum[result.n_rows > 0]
    assert checksums.str.fullmatch("[0-9a-f]+").all() and checksums.is_unique


def volume_multiple_approx(result, tables):
    assert len(result) == sum(map(len, series.symbol_bars(tables).values()))
    for symbol, rows in result.sort_values("ts").set_index("ts").groupby("symbol"):
        volume = series.symbol_bars(tables)[symbol].volume
        history = volume.rolling(8640, min_periods=1)
        has_min_history = rows.n_history >= 864
        assert (rows.volume == volume).all() and (
            rows.n_history == history.count()
        ).all()
        assert (rows.median_volume.notna() == has_min_history).all()
        assert rows.median_volume.between(
            0.98 * history.quantile(0.49), 1.02 * history.quantile(0.51)
        )[has_min_history].all()
        assert np.allclose(
            rows.vol_mult,
            series.mask_non_finite(volume / rows.median_volume),
            equal_nan=True,
        )


def _hamilton_filter(returns, params):
    """Return the log-likelihood and filtered up-state probabilities, starting from the stationary distribution."""
    prior = (1 - params.stay_down) / (2 - params.stay_up - params.stay_down)
    log_likelihood = 0.0
    filtered = []
    for ret in returns:
        up = (
            prior
            * math.exp(-(((ret - params.mean_up) / params.sd_up) ** 2) / 2)
            / params.sd_up
        )
        down = (
            (1 - prior)
            * math.exp(-(((ret - params.mean_down) / params.sd_down) ** 2) / 2)
            / params.sd_down
        )
        log_likelihood += math.log(up + down)
        filtered.append(up / (up + down))
        prior = filtered[-1] * params.stay_up + (1 - filtered[-1]) * (
            1 - params.stay_down
        )
    return log_likelihood, np.array(filtered)


def markov_regime_4h(result, tables):
    returns = series.per_symbol(
        tables,
        lambda bars: np.log(series.resample_bars(bars, "4h").close)
        .diff()
        .to_frame("ret"),
    )
    assert_same_rows(result[["symbol", "ts", "ret"]], returns.dropna())
    for _, rows in result.sort_values("ts").groupby("symbol"):
        fitted = rows.drop(columns=["symbol", "ts", "ret"])
        if len(rows) < 30 or rows.ret.nunique() == 1:
            assert fitted.isna().all(axis=None)
            continue
        log_likelihood, filtered = _hamilton_filter(rows.ret, fitted.iloc[0])
        assert (
            log_likelihood >= -len(rows) * (math.log(rows.ret.std(ddof=0)) + 0.5) - 1e-6
        )
        assert np.allclose(rows.p_filtered, filtered, atol=1e-6)
        assert (
            np.average(rows.ret, weights=filtered)
            >= np.average(rows.ret, weights=1 - filtered) - 1e-12
        )
        assert np.allclose(
            rows.prob_up, series.exponential_smooth(rows.p_filtered, 0.2)
        )
        assert (rows.state_up == (rows.prob_up > 0.5)).all()


def daily_combined_regime(result, tables):
    returns = series.per_symbol(
        tables,
        lambda bars: series.resample_bars(bars, "D").close.pct_change().to_frame("ret"),
    )
    trends = market.daily_trend_regime(tables).drop(columns=["tma", "atr"])
    expected = trends.merge(returns.rename(columns={"ts": "bar_day"}))
    assert_same_rows(result[list(expected)], expected)
    for _, rows in result.groupby("symbol"):
        can_fit = rows.ret.count() >= 30 and rows.ret.nunique() > 1
        assert (rows.vol_prob_low.notna() == (rows.ret.notna() & can_fit)).all()
        if can_fit:
            ret = rows.ret.dropna()
            p_low_vol = rows.vol_prob_low.dropna()
            assert p_low_vol.between(0, 1).all()
            assert np.cov(ret, aweights=p_low_vol, ddof=0) <= np.cov(
                ret, aweights=1 - p_low_vol, ddof=0
            ) * (1 + 1e-9)
    volatility = np.select(
        [result.vol_prob_low > 0.5, result.vol_prob_low.isna()],
        ["LOW_VOL", "UNKNOWN"],
        "HIGH_VOL",
    )
    assert (result.vol_regime == volatility).all()
    assert (
        result.regime == result.trend_regime.fillna("NA") + "_" + result.vol_regime
    ).all()
    codes = result.regime.map(
        {"BEAR_HIGH_VOL": 0, "BEAR_LOW_VOL": 1, "BULL_HIGH_VOL": 2, "BULL_LOW_VOL": 3}
    )
    assert np.array_equal(result.regime_code, codes, equal_nan=True)


def _check_leaderboard(result, expected):
    assert_same_rows(result.drop(columns="board_rank"), expected)
    leaderboard = result.sort_values("board_rank")
    assert list(leaderboard.board_rank) == list(range(1, len(leaderboard) + 1))
    assert leaderboard.profit_factor.fillna(np.inf).is_monotonic_decreasing


def short_parameter_sweep(result, tables):
    _check_leaderboard(result, outcomes.short_sweep_without_ranks(tables))


def long_parameter_sweep(result, tables):
    _check_leaderboard(result, outcomes.long_sweep_without_ranks(tables))


def feature_cutpoints_approx(result, tables):
    values = dict(list(tables.sql("feature_values").dropna().groupby("feature").value))
    values["funding_rate_abs"] = values["funding_rate"].abs()
    assert set(result.feature) == set(values)
    for feature, rows in result.sort_values("pct").groupby("feature"):
        assert list(rows.pct) == [10, 20, 30, 33, 40, 50, 60, 66, 70, 80, 90]
        assert (
            rows.cutpoint.is_monotonic_increasing
            and (rows.n_values == len(values[feature])).all()
        )
        assert all(
            _within_rank_error(row.cutpoint, values[feature], row.pct / 100)
            for row in rows.itertuples()
        )


def feature_value_sample(result, tables):
    values = tables.sql("feature_values").dropna()
    assert (
        len(result.merge(values)) == len(result)
        and not result.duplicated(["feature", "trade_id"]).any()
    )
    for feature, population in values.groupby("feature").value:
        sampled = result[result.feature == feature]
        assert sorted(sampled.draw_no) == list(range(1, min(len(population), 1000) + 1))
        assert (
            abs(
                (sampled.value > population.median()).mean()
                - (population > population.median()).mean()
            )
            < 0.06
        )


def stream_sliding_volume(result, tables):
    bars = (
        tables["bars"]
        .sort_values("bar_id")
        .drop_duplicates(["symbol", "ts"])
        .dropna(subset="volume")
    )
    windowed = pd.concat(
        bars.assign(period_start=bars.ts.dt.floor("6h") - pd.Timedelta(hours=h))
        for h in (0, 6, 12, 18)
    )
    volumes = windowed.groupby(["symbol", "period_start"]).volume
    exact = volumes.agg(
        n_bars="size", mean_volume="mean", max_volume="max"
    ).reset_index()
    assert_same_rows(result[list(exact)], exact)
    for row, (_, values) in zip(
        result.sort_values(["symbol", "period_start"]).itertuples(),
        volumes,
        strict=True,
    ):
        assert _within_rank_error(
            row.median_volume, values, 0.5
        ) and _within_rank_error(row.q95_volume, values, 0.95)


def golden_feature_sample(result, tables):
    trades = tables.sql("distinct_trades").dropna(subset="entry_ts")
    trades["symbol"] = trades.symbol.str.strip().str.upper()
    trades["is_boundary"] = trades.entry_ts.dt.minute.isin([0, 55])
    assert result.symbol.nunique() == min(20, trades.symbol.nunique())
    candidates = trades[trades.symbol.isin(result.symbol)].merge(
        result[["trade_id", "picked_as"]], how="left"
    )
    assert_same_rows(result, candidates.dropna(subset="picked_as")[list(result)])
    assert len(result) == min(800, len(candidates))

    boundary = candidates[candidates.is_boundary].sort_values("trade_id")
    assert (
        (candidates.picked_as == "boundary").sum()
        == (boundary.picked_as == "boundary").sum()
        == min(200, len(boundary))
    )
    entry_times = boundary.groupby("symbol").entry_ts
    assert (
        boundary.picked_as[[*entry_times.idxmin(), *entry_times.idxmax()]] == "boundary"
    ).all()

    strata = candidates.groupby(
        ["symbol", candidates.entry_ts.dt.to_period("M")]
    ).picked_as
    n_sampled = strata.agg(lambda s: (s == "spread").sum())
    has_unsampled = strata.agg(lambda s: s.isna().any())
    assert (n_sampled[has_unsampled] >= n_sampled.max() - 1).all()


def cv_models_oof(result, tables, least_auc=0.6):
    test_rows = (
        tables.sql("purged_time_folds")
        .query("row_role == 'test'")
        .merge(tables.sql("trade_targets"))
    )
    keys = ["trade_id", "fold", "target"]
    assert_same_rows(result[keys], test_rows.assign(target=test_rows.y_good_05)[keys])
    for model in ("p_logistic", "p_boosted"):
        assert result[model].between(0, 1).all()
        assert (
            len(result) < MIN_ROWS_FOR_MODEL_CHECKS
            or _auc(result.target, result[model]) >= least_auc
        )


def meta_model_train(result, tables):
    rows = (
        tables.sql("meta_training_set")
        .sort_values(["entry_ts", "trade_id"])
        .rename(columns={"y_pnl_pos": "y_true"})
    )
    blocks = np.array_split(range(len(rows)), 12)
    test_blocks = [
        rows.iloc[blocks[block]].assign(split_no=split.split_no)
        for split in tables.sql("combinatorial_splits").itertuples()
        for block in (split.block_a, split.block_b, split.block_c)
    ]
    keys = ["split_no", "trade_id", "y_true"]
    assert_same_rows(result[keys], pd.concat(test_blocks, ignore_index=True)[keys])
    assert result.y_proba.between(0, 1).all()
    assert (
        len(rows) < MIN_ROWS_FOR_MODEL_CHECKS
        or _auc(result.y_true, result.y_proba) >= 0.57
    )


def permutation_importance(result, tables):
    assert sorted(result.feature) == sorted(tables["signals"].columns[-13:])
    assert (result.n_splits == len(tables.sql("combinatorial_splits"))).all()
    assert (
        result.importance_mean.between(-1, 1).all()
        and result.importance_median.between(-1, 1).all()
    )
    assert (result.drop_feature == (result.importance_median <= 0)).all()
    if len(tables.sql("meta_training_set")) >= MIN_ROWS_FOR_MODEL_CHECKS:
        assert "rs_pct" in set(
            result.query("importance_mean > 0").nlargest(3, "importance_mean").feature
        )


def attribution_feature_pruning(result, tables):
    assert result.feature.is_unique and (result.mean_abs_attribution >= 0).all()
    assert (
        result.attribution_rank == result.mean_abs_attribution.rank(method="min")
    ).all()
    assert (result.permutation_rank == result.importance_mean.rank(method="min")).all()
    assert result.drop_feature.sum() == 5
    assert (
        result.lowest_rank[result.drop_feature].max()
        <= result.lowest_rank[~result.drop_feature].min()
    )
    if len(tables.sql("meta_training_set")) >= MIN_ROWS_FOR_MODEL_CHECKS:
        assert "rs_pct" in set(
            result[~result.drop_feature].nlargest(3, "mean_abs_attribution").feature
        )


def score_signals_batch(result, tables):
    keys = ["signal_id", "symbol", "ts"]
    assert_same_rows(result[keys], tables["signals"][keys])
    assert result.p_raw.between(0, 1).all() and result.p_cal.between(0, 1).all()
    assert result.sort_values(["p_raw", "p_cal"]).p_cal.is_monotonic_increasing
    training_rows = tables.sql("meta_training_set").merge(result, on="signal_id")
    if len(training_rows) >= MIN_ROWS_FOR_MODEL_CHECKS:
        assert _auc(training_rows.y_pnl_pos, training_rows.p_raw) >= 0.6
        assert abs(training_rows.p_cal.mean() - training_rows.y_pnl_pos.mean()) <= 0.1


def stream_score_signals(result, tables):
    score_signals_batch(result, tables)
    assert (result.take_signal == (result.p_cal >= 0.64)).all()


def online_feature_assembly(result, tables):
    signals = tables["signals"].sort_values("ts")
    trades = tables.sql("distinct_trades")
    assert set(signals.columns) <= set(result.columns)
    assert_same_rows(
        result[["signal_id", "trade_id"]],
        tables.sql("replay_nearest_trade")[["signal_id", "trade_id"]],
    )

    bar_features = tables.sql("open_interest_features")[
        ["symbol", "ts", "est_leverage", "oi_z_7d"]
    ].sort_values("ts")
    signal_keys = signals[["signal_id", "symbol", "ts"]]
    recomputed = pd.merge_asof(
        signal_keys, bar_features, on="ts", by="symbol"
    ).set_index("signal_id")
    stored = (
        result[["signal_id", "trade_id"]]
        .merge(trades, how="left")
        .set_index("signal_id")
    )
    expected = (
        stored[["est_leverage", "oi_z_7d"]]
        .fillna(recomputed)
        .fillna(signals.set_index("signal_id"))
        .reset_index()
    )
    assert_same_rows(result[list(expected)], expected)

    hourly_adx = (
        market.atr_rsi_adx_timeframes(tables)
        .query("timeframe == '1h'")[["symbol", "ts", "adx"]]
        .sort_values("ts")
    )
    with_adx = pd.merge_asof(
        signals,
        hourly_adx.assign(ts=hourly_adx.ts + pd.Timedelta(hours=1)),
        on="ts",
        by="symbol",
    )
    expected = stored.adx_1h.fillna(
        with_adx.adx.fillna(with_adx.adx_1h).set_axis(with_adx.signal_id)
    ).reset_index()
    assert_same_rows(result[list(expected)], expected)

    closed_trades = (
        tables.sql("closed_trades")
        .query("exit_ts > entry_ts")
        .sort_values(["exit_ts", "trade_id"])
    )
    win_rates = (
        (closed_trades.pnl_r > 0)
        .rolling(20, min_periods=1)
        .mean()
        .groupby(closed_trades.exit_ts)
        .last()
    )
    expected = signals[["signal_id"]].assign(
        win_rate_20=series.as_of(win_rates, signals.ts)
    )
    assert_same_rows(result[list(expected)], expected)


def signal_regime_context(result, tables):
    signals = tables["signals"]
    bars = series.symbol_bars(tables)["ELUVUSD"]
    params = result.iloc[0]
    closes_4h = series.resample_bars(bars, "4h").close
    daily_closes = series.resample_bars(bars, "D").close
    returns_4h = np.log(closes_4h).diff().dropna()
    daily_returns = daily_closes.pct_change().dropna()
    vol_params = pd.Series(
        {
            f"{name}_{role}": params[f"{name}_{state}"]
            for name, (role, state) in VOLATILITY_STATES
        }
    )
    train_returns = returns_4h[:"2024-05-19"]
    assert (
        _hamilton_filter(train_returns, params)[0]
        >= -len(train_returns) * (math.log(train_returns.std(ddof=0)) + 0.5) - 1e-6
    )

    def as_of_period_end(values, freq):
        completed = (
            values.rename("value")
            .set_axis(values.index + pd.Timedelta(freq))
            .rename_axis("ts")
            .reset_index()
        )
        return (
            pd.merge_asof(signals.sort_values("ts"), completed, on="ts")
            .set_index("signal_id")
            .value
        )

    macd = series.exponential_smooth(closes_4h, 2 / 13) - series.exponential_smooth(
        closes_4h, 2 / 27
    )
    trends = (
        market.daily_trend_regime(tables)
        .query("symbol == 'ELUVUSD'")
        .set_index("bar_day")
    )
    trend_established = ((daily_closes - trends.tma).abs() > 2 * trends.atr).cummax()
    prob_up = series.exponential_smooth(
        pd.Series(_hamilton_filter(returns_4h, params)[1], returns_4h.index), 0.2
    )
    expected = pd.DataFrame(
        {
            "regime_up": ~(
                as_of_period_end(macd - series.exponential_smooth(macd, 0.2), "4h") <= 0
            ),
            "markov_prob_up_4h": as_of_period_end(prob_up, "4h"),
            "trend_regime_1d": as_of_period_end(
                trends.trend_regime.where(trend_established), "1D"
            ),
            "vol_prob_low_1d": as_of_period_end(
                pd.Series(
                    _hamilton_filter(daily_returns, vol_params)[1], daily_returns.index
                ),
                "1D",
            ),
        }
    ).reset_index()
    assert_same_rows(result[list(expected)], expected, 1e-5)
    with_regime = result.dropna(subset=["trend_regime_1d", "vol_prob_low_1d"])
    assert result.regime_code_1d.count() == len(with_regime)
    assert (
        with_regime.regime_code_1d
        == 2 * (with_regime.trend_regime_1d == "BULL")
        + (with_regime.vol_prob_low_1d > 0.5)
    ).all()


def trade_entry_snapshots(result, tables):
    trades = outcomes.signals_to_trades_run(tables).merge(
        tables["signals"].drop(columns=["symbol", "ts"])
    )
    quality = market.entry_quality_panel(tables).rename(
        columns={"ts": "entry_ts", "prior_1d_ret": "from_bars"}
    )
    trades = trades.merge(quality, how="left", on=["symbol", "entry_ts"]).sort_values(
        ["entry_ts", "trade_no"]
    )
    passthrough_columns = [
        "signal_id",
        "trade_no",
        "symbol",
        "entry_ts",
        "pnl_r",
        "lead_vol_level",
    ]
    expected = trades[[*passthrough_columns, "days_since_prev_break", "rv_3d"]].assign(
        break_dist_atr=(trades.entry_price - trades.break_level) / trades.atr_at_entry,
        prior_1d_ret=trades.prior_1d_ret.fillna(trades.from_bars),
        win_rate_20=(trades.pnl_r > 0).rolling(20, min_periods=1).mean().shift(),
    )
    assert_same_rows(result[list(expected)], expected)
    assert result[REGIME_SETS].notna().any().all()


def manifest_coverage_check(result, tables):
    signals = tables["signals"]
    manifest = tables.sql("feature_autodetect").query("verdict == 'keep'")
    stored, assembled = (
        result[result.input_name == name] for name in ("stored", "assembled")
    )
    expected = pd.DataFrame(
        {"input_name": "stored", "feature": manifest.column_name}
    ).assign(
        feature_kind=manifest.feature_kind,
        present=manifest.column_name.isin(signals.columns),
        n_rows=len(signals),
        n_missing=signals.reindex(columns=manifest.column_name).isna().sum().to_numpy(),
        passes=False,
    )
    assert_same_rows(stored, expected)
    assert (
        sorted(assembled.feature) == sorted(stored.feature) and assembled.passes.all()
    )


def pinned_regression_run(result, tables):
    assert len(result) == 10 and not result.duplicated(["side", "output_name"]).any()
    assert (
        result.matches == (result.baseline_fingerprint == result.current_fingerprint)
    ).all()
    scan_outputs, trade_outputs = (
        result[result.output_name.isin(names)]
        for names in (["strength", "signals"], ["trades"])
    )
    assert (
        scan_outputs.matches.all()
        and (scan_outputs.n_baseline == scan_outputs.n_current).all()
    )
    assert (
        trade_outputs.matches == (trade_outputs.n_baseline == 0)
    ).all() and trade_outputs.n_baseline.any()


def scan_to_score_run(result, tables):
    for side, scan in (
        ("short", entries.short_signals),
        ("long", entries.scan_long_signals),
    ):
        rows = result[result.side == side]
        signals = scan(tables)
        assert_same_rows(rows[["symbol", "ts"]], signals[["symbol", "ts"]])
        assert_same_rows(
            rows[rows.traded][OUTCOME_COLUMNS],
            outcomes.simulate_trades(tables, signals).reindex(columns=OUTCOME_COLUMNS),
        )
        assert rows.sort_values(["p_raw", "p_cal"]).p_cal.is_monotonic_increasing
        assert rows.n_tests.any() or (rows.p_cal == rows.p_raw).all()
    assert result.p_raw.between(0, 1).all() and result.p_cal.between(0, 1).all()
    assert (result.p_oos.notna() == (result.n_tests > 0)).all()
    assert result[REGIME_SETS].notna().any().all() and result[~result.traded][
        REGIME_SETS
    ].isna().all(axis=None)


def screen_to_deployment_run(result, tables):
    numeric = set(
        tables.sql("feature_autodetect")
        .query("verdict == 'keep' and feature_kind == 'numeric'")
        .column_name
    )
    selected = set(tables.sql("strongest_features").feature) or numeric
    # Only rs_pct is predictive in the synthetic trades, and its ties leave an outer decile too small for screening.
    cv_models_oof(result, tables, least_auc=0.6 if "rs_pct" in selected else 0)
    assert set(result.numeric_features) == {"|".join(sorted(numeric & selected))}
    in_scope = (result.scope_name == "all") | (result.risk_on == 1)
    assert (
        result.take_trade == (in_scope & (result.p_cal >= result.threshold_pct / 100))
    ).all()
    assert result.sort_values(
        [result.model_name[0], "p_cal"]
    ).p_cal.is_monotonic_increasing
