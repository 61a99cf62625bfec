WITH steps AS (SELECT *, (epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY symbol ORDER BY ts)) / 1e6 AS step
    FROM $stream_bars_upsert),
typical AS (SELECT symbol, median(step) AS median_step FROM steps GROUP BY symbol),
delivered AS (SELECT symbol, count(*) AS n_rows FROM bars GROUP BY symbol)
SELECT symbol, n_rows, count(*) AS n_bars, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (isfinite(open_interest)) / count(*) AS open_interest_coverage,
       count(*) FILTER (isfinite(funding_rate)) / count(*) AS funding_coverage,
       min(step) AS min_step, median_step, max(step) AS max_step, count(*) FILTER (step > 1.5 * median_step) AS n_gaps
FROM steps JOIN typical USING (symbol) JOIN delivered USING (symbol)
GROUP BY symbol, n_rows, median_step
