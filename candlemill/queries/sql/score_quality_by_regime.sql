WITH states AS (
    SELECT trade_id, regime_name, coalesce(state::VARCHAR, '<NA>') AS regime_state
    FROM $trade_regime_codes UNPIVOT INCLUDE NULLS (state FOR regime_name IN (s1, s2, s3, s4, s5, s6))
),
placed AS (
    SELECT *, (rank() OVER (slice ORDER BY score) + count(*) OVER (slice ORDER BY score)) / 2 AS mid_rank,
           avg(target) OVER (slice ORDER BY score DESC) AS precision_here
    FROM $model_scores JOIN states USING (trade_id)
    WINDOW slice AS (PARTITION BY model_name, regime_name, regime_state)
)
SELECT model_name, regime_name, regime_state, count(*) AS n_rows,
       (avg(mid_rank) FILTER (target = 1) - (sum(target) + 1) / 2) / nullif(sum(1 - target), 0) AS auc,
       IF(avg(target) < 1, avg(precision_here) FILTER (target = 1), NULL) AS avg_precision,
       avg(pow(score - target, 2)) AS brier
FROM placed
GROUP BY model_name, regime_name, regime_state
