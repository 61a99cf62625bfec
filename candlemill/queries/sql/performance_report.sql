WITH days AS (
    SELECT *, coalesce(equity / nullif(lag(equity) OVER (PARTITION BY variant ORDER BY exit_day), 0) - 1, 0) AS ret
    FROM $daily_equity_curve
),
by_day AS (
    SELECT variant, min(exit_day) AS start_day, max(exit_day) AS end_day, abs(min(drawdown_pct)) AS max_drawdown_pct,
           coalesce(sqrt(365) * avg(ret) / nullif(stddev_samp(ret), 0), 0) AS sharpe
    FROM days GROUP BY variant
)
SELECT variant, start_day, end_day, count(*) AS n_trades, sum(result) AS net_profit, avg(result) AS avg_pnl,
       sum(result) / 10 AS total_return_pct, max_drawdown_pct, sharpe, 100 * avg((result > 0)::INT) AS win_rate_pct,
       IF(max(result) > 0, sum(greatest(result, 0)) / sum(-result) FILTER (result < 0), 0) AS profit_factor
FROM (SELECT variant, coalesce(pnl, 0) AS result FROM $closed_trades) JOIN by_day USING (variant)
GROUP BY ALL
