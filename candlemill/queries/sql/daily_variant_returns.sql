WITH closed AS (SELECT variant, exit_ts::DATE AS exit_day, pnl_r FROM $closed_trades),
spans AS (SELECT DISTINCT variant, min(exit_day) OVER () AS first_day, max(exit_day) OVER () AS last_day FROM closed),
calendar AS (SELECT variant, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS exit_day FROM spans)
SELECT variant, exit_day, coalesce(sum(pnl_r), 0) AS ret
FROM calendar LEFT JOIN closed USING (variant, exit_day)
GROUP BY variant, exit_day
