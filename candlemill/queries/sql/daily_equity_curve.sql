WITH closed AS (SELECT variant, exit_ts::DATE AS exit_day, pnl, regime_up FROM $closed_trades),
calendar AS (
    SELECT variant, unnest(generate_series(min(closed.exit_day), max(closed.exit_day), INTERVAL 1 DAY))::DATE
           AS exit_day
    FROM closed GROUP BY variant
),
days AS (
    SELECT variant, exit_day, coalesce(sum(pnl), 0) AS daily_pnl,
           1000 + coalesce(sum(sum(pnl)) OVER so_far, 0) AS equity,
           coalesce(sum(sum(pnl) FILTER (regime_up)) OVER so_far, 0) AS cum_pnl_up,
           coalesce(sum(sum(pnl) FILTER (NOT regime_up)) OVER so_far, 0) AS cum_pnl_down
    FROM calendar LEFT JOIN closed USING (variant, exit_day)
    GROUP BY variant, exit_day
    WINDOW so_far AS (PARTITION BY variant ORDER BY exit_day)
)
SELECT variant, exit_day, daily_pnl, equity,
       least(100 * (equity / nullif(max(equity) OVER (PARTITION BY variant ORDER BY exit_day), 0) - 1), 0)
           AS drawdown_pct,
       cum_pnl_up, cum_pnl_down
FROM days
