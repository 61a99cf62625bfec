WITH placed AS (
    SELECT *, count(*) OVER model AS n, row_number() OVER (model ORDER BY score DESC, trade_id) AS place,
           (rank() OVER (model ORDER BY score) + count(*) OVER (model ORDER BY score)) / 2 AS mid_rank,
           avg(target) OVER (model ORDER BY score DESC) AS precision_here,
           least(greatest(score, 1e-12), 1 - 1e-12) AS clipped
    FROM $scoped_scores
    WINDOW model AS (PARTITION BY model_name, scope_name)
)
SELECT model_name, scope_name, count(*) AS n_rows, avg(target) AS pos_rate,
       (avg(mid_rank) FILTER (target = 1) - (sum(target) + 1) / 2) / nullif(sum(1 - target), 0) AS auc,
       IF(pos_rate < 1, avg(precision_here) FILTER (target = 1), NULL) AS avg_precision,
       avg(-ln(IF(target = 1, clipped, 1 - clipped))) AS log_loss, avg(pow(score - target, 2)) AS brier,
       avg(((score >= 0.5) = (target = 1))::INT) AS accuracy_50,
       coalesce(avg(target) FILTER (score >= 0.5), 0) AS precision_50,
       coalesce(avg((score >= 0.5)::INT) FILTER (target = 1), 0) AS recall_50, avg(pnl_r) AS mean_r,
       avg(pnl_r) FILTER (place <= greatest(1, n // 10)) AS top10_mean_r
FROM placed GROUP BY model_name, scope_name
