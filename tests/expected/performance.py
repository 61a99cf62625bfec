"""Reference implementations for performance and overfitting statistics, using dense matrices and all variant pairs."""

from __future__ import annotations

import math
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pandas as pd


def profit_factor(results):
    return (
        results[results > 0].sum() / -results[results < 0].sum()
        if (results < 0).any()
        else np.nan
    )


def _sharpe(returns):
    return (
        returns.mean() / returns.std(ddof=1)
        if len(returns) and returns.min() < returns.max()
        else np.nan
    )


def measures(trades):
    pnl_r = trades.pnl_r.dropna()
    metrics = {
        "n_trades": len(pnl_r),
        "win_rate": (pnl_r > 0).mean(),
        "avg_r": pnl_r.mean(),
    }
    metrics |= {"profit_factor": profit_factor(pnl_r)}
    metrics |= dict.fromkeys(
        ("max_dd", "cagr", "mar", "daily_sharpe", "min_block_sharpe"), np.nan
    )
    equity = 2000 + trades.groupby("exit_ts").pnl.sum().cumsum()
    if len(equity) >= 3:
        metrics["max_dd"] = (1 - equity / equity.cummax()).max()
        years = (equity.index[-1] - equity.index[0]) / pd.Timedelta(days=365.25)
        if equity.iloc[0] > 0 and equity.iloc[-1] > 0:
            with np.errstate(all="ignore"):
                metrics["cagr"] = (equity.iloc[-1] / equity.iloc[0]) ** (1 / years) - 1
                metrics["mar"] = metrics["cagr"] / metrics["max_dd"]
        daily_returns = (
            equity.resample("D").last().ffill().pct_change().dropna().to_numpy()
        )
        if len(daily_returns) >= 10:
            block_sharpes = pd.Series(
                [
                    _sharpe(block)
                    for block in np.array_split(daily_returns, 4)
                    if len(block) >= 5
                ],
                dtype=float,
            )
            metrics["daily_sharpe"] = math.sqrt(365) * _sharpe(daily_returns)
            metrics["min_block_sharpe"] = math.sqrt(365) * block_sharpes.min()
    return {
        name: value if np.isfinite(value) else np.nan for name, value in metrics.items()
    }


def leaderboard(runs):
    summary = pd.DataFrame(
        [{"variant": variant, **measures(trades)} for variant, trades in runs]
    )
    summary["factor"] = summary.profit_factor.mask(
        summary.profit_factor.isna() & (summary.win_rate > 0), np.inf
    )
    sort_order = {
        "factor": False,
        "avg_r": False,
        "max_dd": True,
        "mar": False,
        "win_rate": False,
        "variant": True,
    }
    summary = summary.sort_values(
        list(sort_order), ascending=list(sort_order.values())
    ).drop(columns="factor")
    return summary.assign(board_rank=range(1, len(summary) + 1))


def variant_leaderboard(tables):
    return leaderboard(tables.sql("closed_trades").groupby("variant"))


def _daily_pnl_matrix(tables):
    trades = tables.sql("closed_trades")
    return (
        trades.groupby([trades.exit_ts.dt.floor("D"), "variant"])
        .pnl_r.sum()
        .unstack()
        .asfreq("D")
        .fillna(0)
    )


def deflated_sharpe(tables):
    daily_pnl = _daily_pnl_matrix(tables)
    normal = NormalDist()
    (n_days, n_variants), z, sharpe = (
        daily_pnl.shape,
        (daily_pnl - daily_pnl.mean()) / daily_pnl.std(),
        daily_pnl.apply(_sharpe),
    )
    mean_corr = np.nanmean(daily_pnl.corr().to_numpy()[~np.eye(n_variants, dtype=bool)])
    n_eff = min(max(1 + (n_variants - 1) * (1 - mean_corr), 1), n_variants)
    expected_max_z = 0.4227843351 * normal.inv_cdf(
        1 - 1 / n_eff
    ) + 0.5772156649 * normal.inv_cdf(1 - 1 / (n_eff * math.e))
    result = pd.DataFrame(
        {"sharpe": sharpe, "skew": (z**3).mean(), "kurt": (z**4).mean()}
    )
    result = result.assign(
        n_days=n_days, n_eff=n_eff, sr0=max(sharpe.std(), 1e-6) * expected_max_z
    )
    variance = 1 - result["skew"] * sharpe + (result["kurt"] - 1) * sharpe**2 / 4
    std_error = np.sqrt(variance.clip(lower=1e-12) / (n_days - 1))
    probabilities = {
        name: ((sharpe - threshold) / std_error).map(normal.cdf)
        for name, threshold in (("psr", 0), ("dsr", result.sr0))
    }
    return result.assign(**probabilities).reset_index()


def overfitting_splits(tables):
    daily_pnl, rows = _daily_pnl_matrix(tables), []
    block_ids = np.repeat(
        range(12), [len(block) for block in np.array_split(range(len(daily_pnl)), 12)]
    )
    for test_blocks in combinations(range(12), 3):
        distance = np.abs(block_ids[:, None] - test_blocks).min(axis=1)
        train = daily_pnl[distance > 1].apply(_sharpe)
        test = daily_pnl[distance == 0].apply(_sharpe)
        if (
            (distance > 1).sum() < 5
            or train.isna().all()
            or np.isnan(test[best := train.round(12).idxmax()])
        ):
            continue
        u = np.clip(test.round(12).rank(pct=True)[best], 0.000001, 0.999999)
        rows.append(
            (
                *test_blocks,
                best,
                train[best],
                test[best],
                u,
                math.log(u / (1 - u)),
                u <= 0.5,
            )
        )
    columns = [
        "block_a",
        "block_b",
        "block_c",
        "best_variant",
        "train_sharpe",
        "test_sharpe",
        "u",
        "logit",
        "overfit",
    ]
    return pd.DataFrame(rows, columns=columns)


def robustness_report(tables):
    pnl_r = tables.sql("closed_trades").pnl_r
    splits = overfitting_splits(tables)
    z = 1.959963984540054
    n, win_rate = len(pnl_r), (pnl_r > 0).mean()
    ci_low, ci_high = sorted(
        np.roots([1 + z * z / n, -(2 * win_rate + z * z / n), win_rate * win_rate])
    )
    best = (
        deflated_sharpe(tables)
        .sort_values(["sharpe", "variant"], ascending=[False, True])
        .iloc[0]
    )
    row = {
        "n_trades": n,
        "win_rate": win_rate,
        "win_low": ci_low,
        "win_high": ci_high,
        "profit_factor": profit_factor(pnl_r),
    }
    row |= {
        "avg_r": pnl_r.mean(),
        "best_variant": best.variant,
        **best[["sharpe", "psr", "dsr"]],
    }
    row |= {"n_splits": len(splits), "pbo": splits.overfit.mean()}
    return pd.DataFrame(
        [
            row
            | {
                f"logit_q{pct}": splits.logit.quantile(pct / 100)
                for pct in (10, 50, 90)
            }
        ]
    )
