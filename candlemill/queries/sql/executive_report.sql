WITH scores AS (SELECT DISTINCT trade_id, true AS has_row, IF(isfinite(p_trees), p_trees, NULL) AS score
    FROM oof_scores),
segmented AS (
    SELECT pnl_r, win, exit_final, IF(risk_on = 1, 'RISK_ON', 'NOT_RISK_ON') AS risk,
           CASE WHEN rs_pct > 70 THEN '>70' WHEN rs_pct > 50 THEN '50-70' WHEN rs_pct > 30 THEN '30-50'
                WHEN rs_pct <= 30 THEN '<=30' ELSE '<NA>' END AS strength,
           CASE WHEN score IS NOT NULL THEN 'SCORED' WHEN has_row THEN 'OOF_SCORE_NA' ELSE 'NO_OOF_ROW' END AS coverage,
           IF(score IS NULL, '<NA>', coalesce(list_max(
               [band FOR band IN ['0.60', '0.65', '0.70', '0.75', '0.80', '0.85', '0.90'] IF score >= band::DOUBLE]
           ), '0.00')) AS probability
    FROM $distinct_trades JOIN $trade_regime_codes USING (trade_id) LEFT JOIN scores USING (trade_id)
)
SELECT breakdown, segment, count(*) AS n_trades, count(*) / (SELECT count(*) FROM segmented) AS trade_share,
       avg(pnl_r) AS mean_r, count(*) FILTER (win = 1) / count(*) AS win_rate,
       count(*) FILTER (exit_final = 2) / count(*) AS time_exit_rate
FROM segmented UNPIVOT (segment FOR breakdown IN (risk, strength, coverage, probability))
GROUP BY 1, 2
