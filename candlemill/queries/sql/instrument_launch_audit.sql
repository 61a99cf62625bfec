WITH newest AS (
    SELECT upper(symbol) AS name, category,
           epoch_ms(CASE WHEN launch_time <= 0 THEN NULL WHEN launch_time < 1e11 THEN launch_time * 1000
                         WHEN launch_time > 1e16 THEN launch_time // 1000000 WHEN launch_time > 1e13
                             THEN launch_time // 1000
                         ELSE launch_time END)::TIMESTAMPTZ AS launch_ts
    FROM instruments
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY upper(symbol))
)
SELECT upper(symbol) AS symbol, name IS NOT NULL AS known, category, launch_ts, count(*) AS n_trades,
       count(*) FILTER (entry_ts < launch_ts) AS n_before_launch
FROM $distinct_trades LEFT JOIN newest ON upper(symbol) = name
GROUP BY 1, 2, 3, 4
