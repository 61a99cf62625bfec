WITH scoped AS (SELECT trade_id, unnest(IF(risk_on = 1, ['all', 'risk_on'], ['all'])) AS scope_name
    FROM $trade_regime_codes),
months AS (
    SELECT feature, scope_name, date_trunc('month', entry_ts),
           avg(pnl_r) FILTER (bin = 9) - avg(pnl_r) FILTER (bin = 0) AS delta
    FROM $decile_bins JOIN scoped USING (trade_id) JOIN $distinct_trades USING (trade_id)
    WHERE bin IN (0, 9) AND entry_ts IS NOT NULL AND pnl_r IS NOT NULL
    GROUP BY ALL
)
SELECT feature, scope_name, count(delta)::INT AS n_months, avg(delta) AS mean_delta, stddev_samp(delta) AS std_delta,
       count(*) FILTER (delta > 0) / count(*) AS frac_pos
FROM months GROUP BY ALL
