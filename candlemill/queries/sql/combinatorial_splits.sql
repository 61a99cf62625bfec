WITH blocked AS (SELECT y_pnl_pos AS y, ntile(12) OVER (ORDER BY entry_ts, trade_id) - 1 AS block
    FROM $meta_training_set),
triples AS (
    SELECT a::INT AS block_a, b::INT AS block_b, c::INT AS block_c
    FROM range(12) AS x(a), range(12) AS y(b), range(12) AS z(c)
    WHERE a < b AND b < c ORDER BY ALL LIMIT 30
),
placed AS (SELECT *, least(abs(block - block_a), abs(block - block_b), abs(block - block_c)) AS distance
    FROM blocked, triples),
counted AS (
    SELECT block_a, block_b, block_c, count(*) FILTER (distance > 1) AS n_train,
           count(*) FILTER (distance = 0) AS n_test,
           greatest(count(*) FILTER (distance > 1 AND y = 0), 1) / greatest(count(*) FILTER (distance > 1 AND y = 1),
               1) AS pos_weight
    FROM placed GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY block_a, block_b, block_c)::INT AS split_no, * FROM counted
WHERE n_train >= 100 AND n_test >= 50
