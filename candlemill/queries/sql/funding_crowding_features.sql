WITH carried AS (
    SELECT symbol, ts, last_value(funding_rate IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts) AS rate
    FROM $clean_bars
)
SELECT symbol, ts, rate AS funding_rate, abs(rate) AS funding_abs,
       CASE WHEN count(rate) OVER one_week < 288 THEN NULL
            WHEN min(rate) OVER one_week = max(rate) OVER one_week THEN 0
            ELSE (rate - avg(rate) OVER one_week) / (stddev_samp(rate) OVER one_week + 1e-12) END AS funding_z_7d,
       IF(count(rate) OVER three_days >= 288, sum(rate) OVER three_days, NULL) AS funding_rollsum_3d,
       funding_z_7d * oi_z_7d AS funding_oi_div,
       CASE WHEN oi_z_7d >= 1 AND funding_z_7d >= 1 THEN 1 WHEN oi_z_7d >= 1 AND funding_z_7d <= -1 THEN -1 ELSE 0 END
           AS crowd_side,
       (crowd_side = 1)::INT AS crowded_long, (crowd_side = -1)::INT AS crowded_short
FROM carried JOIN $open_interest_features USING (symbol, ts)
WINDOW three_days AS (PARTITION BY symbol ORDER BY ts ROWS 863 PRECEDING),
       one_week AS (PARTITION BY symbol ORDER BY ts ROWS 2015 PRECEDING)
