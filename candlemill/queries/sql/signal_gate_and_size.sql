SELECT signal_id, meta_p,
       coalesce(bench_macd_hist_4h > 0 OR NOT isfinite(bench_macd_hist_4h), true)
           AND coalesce(lead_trend_slope > 0 AND isfinite(lead_trend_slope), false)
           AND coalesce(lead_vol_level < 0.753777980804443 OR NOT isfinite(lead_vol_level), true) AS risk_on,
       IF(meta_p >= 0 AND meta_p < 0.64, 'meta_prob', 'ok') AS gate_all,
       IF(risk_on, gate_all, 'meta_scope') AS gate_scoped,
       CASE WHEN meta_p <= 0.6 THEN 0.01 WHEN meta_p < 0.9 THEN 0.01 + 0.99 * (meta_p - 0.6) / 0.3 ELSE 1 END
           AS size_mult,
       IF(atr > 0 AND entry > 0 AND isfinite(atr + entry), least(100 * size_mult / (2 * atr), 5000 / entry), NULL)
           AS qty
FROM signals JOIN $attach_predictions USING (signal_id)
