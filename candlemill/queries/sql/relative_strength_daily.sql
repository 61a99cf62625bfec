WITH days AS (SELECT symbol, ts::DATE AS bar_day, arg_max(close, ts) AS close, sum(volume) AS volume FROM $clean_bars
    GROUP BY ALL),
measured AS (
    SELECT symbol, bar_day, close / nullif(lag(close, 7) OVER series, 0) - 1 AS ret_7d,
           median(close * volume) OVER (series ROWS 6 PRECEDING) AS usd_vol_med_24h
    FROM days
    WINDOW series AS (PARTITION BY symbol ORDER BY bar_day)
),
placed AS (
    SELECT *, count(*) OVER (PARTITION BY bar_day) AS n,
           rank() OVER (PARTITION BY bar_day
               ORDER BY ret_7d DESC) + (count(*) OVER (PARTITION BY bar_day, ret_7d) - 1) / 2 AS place
    FROM measured WHERE isfinite(ret_7d)
)
SELECT symbol, bar_day, ret_7d, 100 * (n - place) / greatest(n - 1, 1) AS rs_pct, usd_vol_med_24h FROM placed
