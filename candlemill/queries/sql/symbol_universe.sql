WITH listed AS $listed_symbols,
stored AS (SELECT upper(symbol) AS symbol, count(*) AS n_rows FROM bars GROUP BY 1)
SELECT symbol,
       CASE WHEN n_rows IS NULL THEN 'no_data'
            WHEN n_lines IS NOT NULL OR NOT EXISTS (FROM listed) THEN 'usable'
            ELSE 'unlisted' END AS status,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_rows, 0) AS n_rows
FROM listed FULL JOIN stored USING (symbol)
