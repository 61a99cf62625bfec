WITH gridded AS (FROM $clean_bars WHERE epoch_us(ts) % 300000000 = 0),
grid AS (
    SELECT symbol, arg_min(close, gridded.ts) AS first_close,
           unnest(range(date_trunc('day', min(gridded.ts)), date_trunc('day', max(gridded.ts)) + INTERVAL 1 DAY,
               INTERVAL 5 MINUTE)) AS ts
    FROM gridded GROUP BY symbol
)
SELECT symbol, ts, close IS NOT NULL AS has_bar, close, volume,
       coalesce(last_value(close IGNORE NULLS) OVER so_far, first_close) AS close_filled,
       last_value(funding_rate IGNORE NULLS) OVER so_far AS funding_filled
FROM grid LEFT JOIN gridded USING (symbol, ts)
WINDOW so_far AS (PARTITION BY symbol ORDER BY ts)
