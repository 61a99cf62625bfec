WITH others AS (
    SELECT pullback_type, entry_rule, trend_regime_1d, vol_regime_1d, break_len::VARCHAR AS break_len,
           regime_up::VARCHAR AS regime_up, markov_state_4h::VARCHAR AS markov_state_4h,
           regime_code_1d::VARCHAR AS regime_code_1d, crowd_side::VARCHAR AS crowd_side
    FROM $distinct_trades
),
counted AS (
    SELECT feature AS column_name, 'numeric' AS feature_kind, avg((value IS NULL)::INT) AS missing_rate,
           count(DISTINCT value) AS n_unique
    FROM $feature_values GROUP BY feature
    UNION ALL
    SELECT feature, IF(feature IN ('break_len', 'crowd_side'), 'numeric', 'categorical'), avg((value IS NULL)::INT),
           count(DISTINCT value)
    FROM others UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*))) GROUP BY feature
)
SELECT *, CASE WHEN missing_rate > 0.95 THEN 'too_sparse'
               WHEN n_unique < IF(feature_kind = 'numeric', 5, 2) THEN 'too_few_values'
               WHEN n_unique > 60 AND column_name IN ('pullback_type', 'entry_rule', 'trend_regime_1d', 'vol_regime_1d')
                   THEN 'too_many_values'
               ELSE 'keep' END AS verdict
FROM counted
