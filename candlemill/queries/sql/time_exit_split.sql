SELECT coalesce(pnl_r > 0, false) AS profitable, count(*) AS n_trades, avg(pnl_r) AS mean_r,
       avg(hours_in_trade) AS mean_hours, median(pnl_r) AS median_r
FROM $exit_measures
WHERE exit_class = 'TIME'
GROUP BY 1
