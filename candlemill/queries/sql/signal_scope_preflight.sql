SELECT *, IF(kept, row_number() OVER (PARTITION BY kept ORDER BY ts, symbol, signal_id), NULL) AS seq_no
FROM (SELECT signal_id, symbol, ts, symbol IN (SELECT symbol FROM bars) AS kept FROM signals
    WHERE ts >= '2023-01-01 00:00:00+00')
