SELECT symbol, ts, open_interest * close AS oi_notional,
       IF(count(open_interest) OVER one_day >= 12, oi_notional / (avg(open_interest * close) OVER one_day + 1e-9),
           NULL) AS est_leverage,
       open_interest / nullif(lag(open_interest, 12) OVER series, 0) - 1 AS oi_pct_1h,
       open_interest / nullif(lag(open_interest, 48) OVER series, 0) - 1 AS oi_pct_4h,
       open_interest / nullif(lag(open_interest, 288) OVER series, 0) - 1 AS oi_pct_1d,
       CASE WHEN open_interest IS NULL OR count(open_interest) OVER one_week < 288 THEN NULL
            WHEN min(open_interest) OVER one_week = max(open_interest) OVER one_week THEN 0
            ELSE (open_interest - avg(open_interest) OVER one_week) / (stddev_samp(open_interest) OVER one_week + 1e-12)
       END AS oi_z_7d,
       (open_interest - lag(open_interest, 12) OVER series) / (sum(volume) OVER (series ROWS 11 PRECEDING) + 1e-9)
           AS oi_chg_norm_vol_1h,
       oi_pct_1h * sign(close / nullif(lag(close, 12) OVER series, 0) - 1) AS oi_price_div_1h
FROM $clean_bars
WINDOW series AS (PARTITION BY symbol ORDER BY ts),
       one_day AS (PARTITION BY symbol ORDER BY ts ROWS 287 PRECEDING),
       one_week AS (PARTITION BY symbol ORDER BY ts ROWS 2015 PRECEDING)
