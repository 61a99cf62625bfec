WITH stored AS (SELECT symbol, max(ts) AS last_saved_ts, count(DISTINCT ts) AS n_stored FROM bars GROUP BY symbol),
added AS (
    SELECT symbol, count(*) AS n_added, sum(volume) AS added_volume, max(ts) AS last_ts
    FROM $api_pages_to_bars LEFT JOIN stored USING (symbol)
    WHERE last_saved_ts IS NULL OR ts > last_saved_ts
    GROUP BY symbol
)
SELECT symbol, IF(last_saved_ts IS NULL, 'full', 'update') AS load_mode, last_saved_ts,
       coalesce(n_stored, 0) AS n_stored,
       coalesce(n_added, 0) AS n_added, coalesce(added_volume, 0) AS added_volume,
       coalesce(last_ts, last_saved_ts) AS last_ts
FROM stored FULL JOIN added USING (symbol)
