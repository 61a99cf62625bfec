WITH marked AS (
    SELECT symbol, ts, bar_id > min(bar_id) OVER (PARTITION BY symbol, ts) AS repeated,
           max(ts) OVER (PARTITION BY symbol ORDER BY bar_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM bars
)
SELECT symbol, count(*) FILTER (mark IS NULL OR ts > mark) AS n_appended, count(*) FILTER (repeated) AS n_repeated,
       count(*) FILTER (ts <= mark AND NOT repeated) AS n_late,
       max((epoch_us(mark) - epoch_us(ts)) / 1e6) FILTER (ts <= mark AND NOT repeated) AS max_late_seconds,
       max(ts) AS last_ts
FROM marked GROUP BY symbol
