WITH counted AS (
    SELECT feature, count(value) AS n_values, count(DISTINCT value) AS n_unique, min(value) AS min_value,
           max(value) AS max_value
    FROM $feature_values GROUP BY feature
),
vetted AS (
    SELECT *, CASE WHEN n_values < 2000 THEN 'too_few_samples' WHEN n_unique < 20 THEN 'too_few_unique'
                   WHEN percentile[10] = percentile[90] THEN 'all_thresholds_equal' ELSE 'ok' END AS status,
           IF(status = 'ok', percentile, NULL) AS t
    FROM counted LEFT JOIN $feature_percentiles USING (feature)
)
SELECT feature, status, n_values, n_unique, min_value, max_value, t[10] AS t1, t[20] AS t2, t[30] AS t3, t[40] AS t4,
       t[50] AS t5, t[60] AS t6, t[70] AS t7, t[80] AS t8, t[90] AS t9
FROM vetted
