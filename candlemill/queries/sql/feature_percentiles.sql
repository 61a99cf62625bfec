-- Whole percentiles of every feature. Positions are whole-number arithmetic, so that a tie stays a tie.
WITH known AS (FROM $feature_values WHERE value IS NOT NULL),
extended AS (FROM known UNION ALL SELECT trade_id, 'funding_abs', abs(value) FROM known WHERE feature = 'funding_rate'),
sorted AS (SELECT feature, list(value ORDER BY value) AS v, count(*) - 1 AS last FROM extended GROUP BY feature)
SELECT feature,
       [v[last * p // 100 + 1] + (v[least(last * p // 100 + 1,
           last) + 1] - v[last * p // 100 + 1]) * (last * p % 100 / 100)
        FOR p IN range(1, 100)] AS percentile
FROM sorted
