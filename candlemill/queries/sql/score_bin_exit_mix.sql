WITH scored AS (
    FROM $exit_measures LEFT JOIN (SELECT trade_id, score FROM $model_scores
        WHERE model_name = 'p_trees') USING (trade_id)
),
sorted AS (SELECT list(score ORDER BY score) AS v, count(*) - 1 AS last FROM scored WHERE score IS NOT NULL),
edges AS (
    SELECT list_sort(list_distinct(
               [v[last * k // 10 + 1] + (v[least(last * k // 10 + 1,
                   last) + 1] - v[last * k // 10 + 1]) * (last * k % 10 / 10)
                FOR k IN range(11)]
           ))[2:-2] AS inner_edges
    FROM sorted
)
SELECT IF(score IS NULL, -1, len([edge FOR edge IN inner_edges IF edge < score]))::INT AS bin, count(*) AS n_trades,
       avg((exit_class = 'TP')::INT) AS tp_rate, avg((exit_class = 'SL')::INT) AS sl_rate,
       avg((exit_class = 'TIME')::INT) AS time_rate, avg((exit_class = 'OTHER')::INT) AS other_rate,
       avg(score) AS mean_score, avg(pnl_r) AS mean_r, sum(pnl_r) AS sum_r, avg(mfe_over_atr) AS mean_mfe,
       avg(mae_over_atr) AS mean_mae
FROM scored, edges
GROUP BY 1
