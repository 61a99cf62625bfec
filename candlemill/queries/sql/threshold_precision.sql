SELECT model_name, threshold, count(*) AS n_rows, avg(target) AS "precision"
FROM (SELECT *, unnest(range(1, 10)) / 10 AS threshold FROM $model_scores)
WHERE score >= threshold
GROUP BY model_name, threshold
