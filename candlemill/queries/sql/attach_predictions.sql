WITH means AS (
    SELECT sym, floor(epoch(ts) / 300) AS step, avg(meta_p) AS meta_p FROM predictions WHERE isfinite(meta_p)
    GROUP BY ALL
)
SELECT signal_id, to_timestamp(max(step) * 300) AS pred_ts, arg_max(meta_p, step) AS meta_p
FROM signals LEFT JOIN means ON sym = symbol AND step <= floor(epoch(ts) / 300) AND step >= floor(epoch(ts) / 300) - 2
GROUP BY signal_id
