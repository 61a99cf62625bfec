WITH placed AS (
    SELECT trade_id, entry_ts, (ntile(6) OVER (ORDER BY entry_ts, trade_id) - 1)::INT AS own_fold
    FROM $distinct_trades WHERE entry_ts IS NOT NULL AND pnl_r IS NOT NULL
),
folds AS (SELECT own_fold AS fold, min(entry_ts) AS test_start, max(entry_ts) AS test_end FROM placed GROUP BY own_fold)
SELECT fold, trade_id,
       CASE WHEN own_fold = fold THEN 'test' WHEN entry_ts BETWEEN test_start AND test_end + INTERVAL 24 HOUR
           THEN 'purged'
            ELSE 'train' END AS row_role,
       test_start, test_end
FROM placed, folds
