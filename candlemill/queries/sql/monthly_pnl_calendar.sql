WITH days AS (
    SELECT variant, year(exit_day)::INT AS exit_year, strftime(exit_day, 'm%m') AS month, daily_pnl
    FROM $daily_equity_curve
)
SELECT variant, exit_year, coalesce(COLUMNS('^m\d\d'), 0)
FROM days PIVOT (sum(daily_pnl) FOR month IN ('m01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09', 'm10',
    'm11', 'm12'))
