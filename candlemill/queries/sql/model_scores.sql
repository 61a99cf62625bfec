-- One row per model and trade with a finite score.
SELECT model_name, trade_id, score, (target = 1)::INT AS target, risk_on, IF(isfinite(pnl_r), pnl_r, NULL) AS pnl_r
FROM (SELECT DISTINCT * FROM oof_scores) UNPIVOT (score FOR model_name IN (p_linear, p_trees))
WHERE isfinite(score)
