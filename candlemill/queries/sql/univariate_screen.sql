WITH solid AS (
    SELECT *, rank() OVER (slice ORDER BY bin) AS by_bin,
           rank() OVER (slice ORDER BY mean_r) - rank() OVER (slice ORDER BY mean_r DESC) AS by_result,
           rank() OVER (slice ORDER BY time_rate) - rank() OVER (slice ORDER BY time_rate DESC) AS by_time
    FROM $decile_bin_summary
    WHERE n_r >= 200
    WINDOW slice AS (PARTITION BY feature, slice_name, slice_state)
),
trends AS (
    SELECT feature, slice_name, slice_state, nullif(corr(by_bin, by_result), 'nan') AS spearman_r,
           nullif(corr(by_bin, by_time), 'nan') AS spearman_time
    FROM solid GROUP BY ALL HAVING count(*) >= 3
)
SELECT feature, slice_name, slice_state, bottom.n_r AS n_bin0, top.n_r AS n_bin9, top.mean_r - bottom.mean_r AS delta_r,
       top.mean_r_not_time - bottom.mean_r_not_time AS delta_r_not_time,
       top.time_rate - bottom.time_rate AS delta_time_rate,
       spearman_r, spearman_time, abs(delta_r) AS score_abs, delta_r - 0.5 * delta_time_rate AS score_net
FROM (FROM solid WHERE bin = 0) AS bottom
JOIN (FROM solid WHERE bin = 9) AS top USING (feature, slice_name, slice_state)
LEFT JOIN trends USING (feature, slice_name, slice_state)
