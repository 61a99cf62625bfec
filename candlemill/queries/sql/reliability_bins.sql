WITH clipped AS (SELECT model_name AS model, target, least(greatest(score, 1e-12), 1 - 1e-12) AS p FROM $model_scores),
bins AS (
    SELECT model_name, k::INT AS bin, count(p) AS n_rows, avg(p) AS mean_p, avg(target) AS observed_rate
    FROM (FROM unnest(['p_linear', 'p_trees']) AS models(model_name), range(20) AS edges(k))
    LEFT JOIN clipped ON model = model_name AND p >= k / 20 AND p < (k + 1) / 20
    GROUP BY ALL
)
SELECT *, sum(n_rows * abs(observed_rate - mean_p)) OVER model / sum(n_rows) OVER model AS ece
FROM bins WINDOW model AS (PARTITION BY model_name)
