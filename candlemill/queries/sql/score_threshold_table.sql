WITH selected AS (
    SELECT model_name, scope_name, pct::INT AS threshold_pct, count(*) AS n_trades, avg(target) AS pos_rate,
           avg(pnl_r) AS mean_r, sum(pnl_r) AS sum_r
    FROM $scoped_scores JOIN range(0, 101, 2) AS thresholds(pct) ON score >= pct / 100
    WHERE pnl_r IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 200
)
SELECT *, dense_rank() OVER (model ORDER BY round(mean_r, 6) DESC)::INT AS rank_by_mean,
       dense_rank() OVER (model ORDER BY round(sum_r, 6) DESC)::INT AS rank_by_sum
FROM selected WINDOW model AS (PARTITION BY model_name, scope_name)
