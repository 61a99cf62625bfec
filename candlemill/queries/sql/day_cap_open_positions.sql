WITH book AS (
    SELECT trade_id, entry_ts, exit_ts, row_number() OVER (ORDER BY entry_ts, trade_id) AS place,
           row_number() OVER (PARTITION BY entry_ts::DATE ORDER BY entry_ts, trade_id) AS day_seq
    FROM $distinct_trades WHERE entry_ts IS NOT NULL
)
SELECT book.trade_id, count(earlier.trade_id) AS n_open, book.day_seq, book.day_seq <= 100 AS within_cap
FROM book LEFT JOIN book AS earlier ON earlier.place < book.place
    AND coalesce(earlier.exit_ts, 'infinity') > book.entry_ts
GROUP BY ALL
