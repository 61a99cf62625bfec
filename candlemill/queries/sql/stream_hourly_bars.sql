WITH firsts AS (SELECT * RENAME (ts AS bar_ts) FROM bars QUALIFY bar_id = min(bar_id) OVER (PARTITION BY symbol, ts))
SELECT symbol, date_trunc('hour', bar_ts) AS ts, arg_min(open, bar_ts)::DOUBLE AS open, max(high)::DOUBLE AS high,
       min(low)::DOUBLE AS low, arg_max(close, bar_ts)::DOUBLE AS close, sum(volume) AS volume, count(*) AS n_bars
FROM firsts
WHERE isfinite(open + high + low + close + volume) AND ts + INTERVAL 1 HOUR <= (SELECT max(bars.ts) FROM bars)
GROUP BY ALL
