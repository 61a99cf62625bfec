WITH chosen AS (
    SELECT symbol, min(file_name) AS file_name
    FROM $listed_symbols LEFT JOIN (SELECT DISTINCT file_name FROM raw_csv_lines) ON upper(file_name) = symbol || '.CSV'
    GROUP BY symbol
),
lines AS (SELECT *, ts BETWEEN '2023-01-01 00:00:00+00' AND '2025-11-15 00:00:00+00' AS inside
    FROM $csv_row_quarantine),
vetted AS (
    SELECT symbol, file_name, names,
           CASE WHEN file_name IS NULL THEN 'no_file'
                WHEN symbol IN (SELECT symbol FROM bars) THEN 'skipped'
                WHEN is_complete IS NOT TRUE THEN 'missing_columns'
                WHEN file_name IN (SELECT file_name FROM lines WHERE ts IS NULL) THEN 'bad_time'
                WHEN file_name IN (SELECT file_name FROM lines WHERE inside AND verdict = 'bad_close') THEN 'bad_close'
                ELSE 'converted' END AS status
    FROM chosen LEFT JOIN $csv_headers USING (file_name)
),
converted AS (
    SELECT symbol, count(ts) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, sum(volume) AS sum_volume,
           list_contains(names, 'open_interest') AS has_open_interest,
           list_contains(names, 'funding_rate') AS has_funding
    FROM vetted LEFT JOIN (FROM lines WHERE inside) USING (file_name)
    WHERE status = 'converted'
    GROUP BY ALL
)
SELECT symbol, status, converted.* EXCLUDE (symbol) FROM vetted LEFT JOIN converted USING (symbol)
