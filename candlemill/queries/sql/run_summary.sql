WITH curve AS (
    SELECT *, 2000 + sum(coalesce(pnl, 0)) OVER (PARTITION BY variant ORDER BY exit_ts, trade_id) AS equity
    FROM $closed_trades
),
moves AS (
    SELECT *, IF(row_number() OVER run = 1, 0, equity / nullif(lag(equity) OVER run, 0) - 1) AS ret,
           equity / nullif(max(equity) OVER run, 0) - 1 AS drawdown
    FROM curve
    WINDOW run AS (PARTITION BY variant ORDER BY exit_ts, trade_id)
)
SELECT variant, count(*) AS n_trades, min(entry_ts) AS first_entry, max(entry_ts) AS last_entry,
       count(*) FILTER (pnl_r > 0) / count(*) AS win_rate, avg(pnl_r) AS ev_r,
       avg(pnl_r) FILTER (pnl_r > 0) AS avg_win_r,
       avg(pnl_r) FILTER (pnl_r < 0) AS avg_loss_r,
       sum(greatest(pnl_r, 0)) / sum(-pnl_r) FILTER (pnl_r < 0) AS profit_factor,
       sqrt(365) * avg(ret) / nullif(stddev_pop(ret), 0) AS sharpe, min(drawdown) AS max_drawdown
FROM moves GROUP BY variant
