SELECT symbol, pullback_type, entry_rule, break_len, regime_up, count(*) AS n_trades,
       100 * count(*) FILTER (pnl > 0) / count(*) AS win_rate_pct,
       sum(greatest(pnl, 0)) / sum(-pnl) FILTER (pnl < 0) AS profit_factor,
       avg(pnl) AS avg_pnl, median(pnl) AS median_pnl, avg(pnl_r) AS avg_pnl_r, median(pnl_r) AS median_pnl_r
FROM $distinct_trades
GROUP BY ALL
