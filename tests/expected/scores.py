"""Reference implementations of sigmoid (Newton's method) and isotonic (pool adjacent violators) calibration."""

from __future__ import annotations

import numpy as np
import pandas as pd

CALIBRATION_METHODS = ("none", "sigmoid", "isotonic")


def _clip_probabilities(p):
    return np.clip(np.asarray(p, float), 1e-12, 1 - 1e-12)


def _fit_sigmoid(p, y):
    def build_design_matrix(probs):
        return np.column_stack([np.log(probs / (1 - probs)), np.ones(len(probs))])

    x, coef, penalty = build_design_matrix(p), np.zeros(2), np.diag([1.0, 0.0])
    for _ in range(200):
        fitted = 1 / (1 + np.exp(-x @ coef))
        coef -= 0.5 * np.linalg.solve(
            (x.T * fitted * (1 - fitted)) @ x + penalty,
            x.T @ (fitted - y) + penalty @ coef,
        )
    return lambda probs: 1 / (1 + np.exp(-build_design_matrix(probs) @ coef))


def _fit_isotonic(p, y):
    label_counts = pd.Series(y).groupby(p).agg(["sum", "count"])
    pools = []
    for positives, n in label_counts.to_numpy():
        pool = np.array([positives, n, 1])
        while pools and pools[-1][0] / pools[-1][1] > pool[0] / pool[1]:
            pool += pools.pop()
        pools.append(pool)
    fitted = [positives / n for positives, n, width in pools for _ in range(width)]
    return lambda probs: np.interp(probs, label_counts.index, fitted)


def _calibrate(method, train_df, eval_df, model):
    if method == "none":
        return _clip_probabilities(eval_df[model])
    fit = _fit_sigmoid if method == "sigmoid" else _fit_isotonic
    return _clip_probabilities(
        fit(_clip_probabilities(train_df[model]), train_df.target.to_numpy())(
            _clip_probabilities(eval_df[model])
        )
    )


def _load_scores(tables):
    scores = (
        tables["oof_scores"]
        .drop_duplicates("trade_id")
        .sort_values(["entry_ts", "trade_id"])
    )
    return scores.assign(target=(scores.target == 1).astype(int))


def calibration_run(tables):
    scores, rows = _load_scores(tables), []
    n_holdout = max(3 * len(scores) // 10, 1)
    for model in ("p_linear", "p_trees"):
        train_df = scores[:-n_holdout].dropna(subset=model)
        holdout_df = scores[-n_holdout:].dropna(subset=model)
        for method in CALIBRATION_METHODS:
            p = _calibrate(method, train_df, holdout_df, model)
            losses = (
                -np.log(np.where(holdout_df.target == 1, p, 1 - p)).mean(),
                ((p - holdout_df.target) ** 2).mean(),
            )
            rows.append((model, method, len(train_df), len(holdout_df), *losses))
    result = pd.DataFrame(
        rows,
        columns=["model_name", "cal_method", "n_fit", "n_holdout", "log_loss", "brier"],
    )
    return result.assign(
        chosen=result.groupby("model_name").log_loss.rank(method="first") == 1
    )


def deployment_export(tables):
    best = (
        calibration_run(tables)
        .query("chosen")
        .sort_values(["log_loss", "model_name"])
        .iloc[0]
    )
    scores = _load_scores(tables).dropna(subset=best.model_name)
    scores = scores.assign(
        p=_calibrate(best.cal_method, scores, scores, best.model_name)
    ).dropna(subset="pnl_r")
    rows = []
    for scope, scope_df in (("risk_on", scores[scores.risk_on == 1]), ("all", scores)):
        selected = {
            pct: scope_df.pnl_r[scope_df.p >= pct / 100] for pct in range(0, 101, 2)
        }
        ranked_thresholds = sorted(
            (-round(pnl_r.mean(), 6), pct)
            for pct, pnl_r in selected.items()
            if len(pnl_r) >= 200
        )
        for rank, (_, pct) in enumerate(ranked_thresholds[:5], start=1):
            metrics = {
                "n_trades": len(selected[pct]),
                "mean_r": selected[pct].mean(),
                "sum_r": selected[pct].sum(),
            }
            keys = {"scope_name": scope, "choice_no": rank, "threshold_pct": pct}
            rows.append(keys | metrics | {"deployed": not rows})
    return pd.DataFrame(rows).assign(
        model_name=best.model_name, cal_method=best.cal_method
    )
