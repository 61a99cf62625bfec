WITH cuts AS $feature_percentiles,
terciles AS (
    SELECT trade_id, map_from_entries(list((
               feature, CASE WHEN value >= percentile[66] THEN 2 WHEN value <= percentile[33] THEN 0 ELSE 1 END
           ))) AS tercile
    FROM $feature_values JOIN cuts USING (feature)
    WHERE value IS NOT NULL
    GROUP BY trade_id
),
facts AS (
    SELECT greatest(max(percentile[20]) FILTER (feature = 'funding_abs'), 1e-8) AS band,
           IF(bool_or(feature = 'oi_z_7d'), 'oi_z_7d', 'oi_pct_1d') AS interest
    FROM cuts
)
SELECT trade_id,
       CASE WHEN trend_regime_1d ILIKE '%bear%' THEN 0 WHEN trend_regime_1d ILIKE '%bull%' THEN 1 END AS trend_code,
       CASE WHEN vol_regime_1d ILIKE '%high%' THEN 1 WHEN vol_regime_1d ILIKE '%low%' THEN 0 END AS vol_code,
       CASE WHEN funding_rate >= band THEN 1 WHEN funding_rate <= -band THEN -1 WHEN funding_rate IS NOT NULL
           THEN 0 END AS funding_code,
       tercile[interest] - 1 AS oi_code, tercile['days_since_prev_break'] AS freshness_code,
       tercile['consolidation_range_atr'] AS compression_code, tercile['vol_mult'] AS impulse_code,
       2 * (lead_trend_slope > 0)::INT + (tercile['lead_vol_level'] = 2)::INT AS lead_risk_code,
       IF(regime_up IS NULL OR lead_risk_code IS NULL, NULL, regime_up AND lead_risk_code = 2)::INT AS risk_on,
       regime_code_1d AS s1, 2 * markov_state_4h + vol_code AS s2, 3 * funding_code + oi_code + 4 AS s3,
       2 * (crowd_side + 1) + trend_code AS s4, 2 * lead_risk_code + regime_up::INT AS s5,
       3 * freshness_code + compression_code AS s6
FROM $distinct_trades LEFT JOIN terciles USING (trade_id), facts
