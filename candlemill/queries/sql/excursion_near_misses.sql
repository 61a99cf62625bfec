WITH ways AS (
    SELECT exit_class, IF(exit_class = 'SL', mfe_frac_tp, mae_frac_sl) AS way,
           unnest(IF(exit_class = 'SL', [25, 50, 75, 90], [50, 75, 90, 100])) AS level_pct
    FROM $exit_measures WHERE exit_class IN ('SL', 'TP')
)
SELECT exit_class, level_pct, count(*) AS n_values, avg((round(way, 9) >= level_pct / 100)::INT) AS reach_rate,
       avg(way) AS mean_value, quantile_cont(way, 0.5) AS q50, quantile_cont(way, 0.9) AS q90
FROM ways WHERE isfinite(way)
GROUP BY ALL
