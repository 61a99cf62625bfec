WITH slices AS (
    SELECT trade_id, unnest(['all', 'risk_on', 's1', 's3', 's5']) AS slice_name,
           coalesce(unnest([0, risk_on, s1, s3, s5])::VARCHAR, '<NA>') AS slice_state
    FROM $trade_regime_codes
)
SELECT feature, slice_name, slice_state, bin, count(*) AS n_trades, count(pnl_r) AS n_r, avg(pnl_r) AS mean_r,
       avg(pnl_r) FILTER (y_time = 0) AS mean_r_not_time, avg(y_win) AS win_rate, avg(y_time) AS time_rate,
       avg(y_tp) AS tp_rate, avg(y_sl) AS sl_rate, avg(y_good_05) AS good05_rate, avg(y_good_10) AS good10_rate
FROM $decile_bins JOIN slices USING (trade_id) JOIN $trade_targets USING (trade_id) JOIN $distinct_trades USING (trade_id)
GROUP BY ALL
