SELECT * EXCLUDE (bar_id)
FROM $stream_bars_upsert
WHERE ts BETWEEN '2023-01-01 00:00:00+00' AND '2025-11-15 00:00:00+00'
QUALIFY ts < max(ts) OVER (PARTITION BY symbol) OR ts <= (SELECT max(ts) FROM bars) - INTERVAL 5 MINUTE
