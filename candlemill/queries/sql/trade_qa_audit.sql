WITH checked AS (
    SELECT entry_ts IS NULL AS null_entry_ts, exit_ts IS NULL AS null_exit_ts, pnl IS NULL AS null_pnl,
           pnl_r IS NULL AS null_pnl_r, win IS NULL AS null_win, entry_ts >= exit_ts AS entry_ge_exit,
           entry <= 0 AS nonpositive_entry, exit_price <= 0 AS nonpositive_exit_price, qty <= 0 AS nonpositive_qty,
           pnl_r <= 0 AS nonpositive_pnl_r, pnl_r > 0 AS positive_pnl_r,
           coalesce(exit_final, -1) NOT BETWEEN 0 AND 2 AS bad_exit_final,
           exit_final = 0 AS exit_final_0, exit_final = 1 AS exit_final_1, exit_final = 2 AS exit_final_2,
           win = 0 AS win_0, win = 1 AS win_1, win = (pnl_r <= 0)::INT AS win_mismatch
    FROM $finite_trades
)
SELECT check_name, count(*) FILTER (met) AS n_rows, n_rows / count(*) AS rate
FROM checked UNPIVOT INCLUDE NULLS (met FOR check_name IN (COLUMNS(*)))
GROUP BY check_name
