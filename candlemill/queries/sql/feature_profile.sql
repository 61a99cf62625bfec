WITH labelled AS (SELECT *, coalesce(pnl_r >= 0, false)::INT AS y FROM $distinct_trades),
texts AS (
    SELECT feature, value, count(*) AS n, avg(y) AS rate
    FROM labelled UNPIVOT INCLUDE NULLS (value FOR feature IN (pullback_type, entry_rule, trend_regime_1d,
        vol_regime_1d))
    GROUP BY ALL
)
SELECT feature, count(value) AS n_values, count(*) - count(value) AS n_missing, avg(value) AS mean_value,
       stddev_samp(value) AS std_value, min(value) AS min_value, max(value) AS max_value,
       IF(count(value) >= 30, nullif(corr(value, y), 'nan'), NULL) AS corr_y
FROM $feature_values JOIN labelled USING (trade_id) GROUP BY feature
UNION ALL BY NAME
SELECT feature, sum(IF(value IS NULL, 0, n))::BIGINT AS n_values, sum(IF(value IS NULL, n, 0))::BIGINT AS n_missing,
       count(value) AS n_unique,
       array_to_string((list(value ORDER BY n DESC, value) FILTER (value IS NOT NULL))[:5], '|') AS top_values,
       array_to_string((list(value ORDER BY rate DESC, value) FILTER (value IS NOT NULL))[:5], '|') AS top_positive
FROM texts GROUP BY feature
