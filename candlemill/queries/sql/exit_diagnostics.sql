SELECT exit_class, measure_name, count(*) AS n_trades, count(value) AS n_values, avg(value) AS mean_value,
       quantile_cont(value, 0.05) AS q05, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, quantile_cont(value, 0.95) AS q95
FROM $exit_measures UNPIVOT INCLUDE NULLS (value FOR measure_name IN (COLUMNS(* EXCLUDE (trade_id, exit_class))))
GROUP BY ALL
