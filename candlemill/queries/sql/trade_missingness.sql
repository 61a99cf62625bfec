WITH flags AS (
    SELECT symbol AS of_symbol, coalesce(strftime(entry_ts, '%Y-%m'), '<NA>') AS of_month, COLUMNS(*) IS NULL
    FROM $finite_trades
),
cells AS (FROM flags UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (of_symbol, of_month)))))
SELECT grain, IF(grain LIKE 'symbol%', of_symbol, '*') AS symbol, IF(grain LIKE '%month', of_month, '*') AS entry_month,
       column_name, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing, avg(missing::INT) AS missing_rate
FROM cells, unnest(['all', 'symbol', 'month', 'symbol_month']) AS grains(grain)
WHERE grain <> 'symbol_month' OR regexp_matches(column_name, '^(oi_|est_|crowded_|funding_|lead_|bench_)')
GROUP BY ALL
