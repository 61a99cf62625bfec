WITH cells AS (
    SELECT file_name, line_no, is_complete, field,
           trim(string_split(line_text, ',')[list_position(names, field)], E' \t\r\n') AS cell
    FROM raw_csv_lines LEFT JOIN $csv_headers USING (file_name),
         unnest(['open_time', 'open', 'high', 'low', 'close', 'volume', 'turnover', 'open_interest', 'funding_rate'])
             AS fields(field)
    WHERE line_no > 1 AND trim(line_text, E' \t\r\n') <> ''
),
lines AS (
    SELECT file_name, line_no, is_complete, max(cell) FILTER (field = 'open_time') AS stamp,
           map_from_entries(list((field, IF(isfinite(TRY_CAST(cell AS DOUBLE)), TRY_CAST(cell AS DOUBLE), NULL))))
               AS number
    FROM cells
    GROUP BY ALL
),
typed AS (
    SELECT file_name, line_no, is_complete,
           CASE WHEN regexp_full_match(stamp, '\d{1,13}') THEN epoch_ms(TRY_CAST(stamp AS BIGINT))::TIMESTAMPTZ
                WHEN regexp_full_match(stamp, '\d\d/\d\d/\d{4} \d\d:\d\d')
                    THEN try_strptime(stamp, '%d/%m/%Y %H:%M')::TIMESTAMPTZ
                WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
                    THEN TRY_CAST(stamp AS TIMESTAMPTZ) END AS ts,
           TRY_CAST(number['open'] AS FLOAT) AS open, TRY_CAST(number['high'] AS FLOAT) AS high,
           TRY_CAST(number['low'] AS FLOAT) AS low, TRY_CAST(number['close'] AS FLOAT) AS close,
           number['volume'] AS volume, number['turnover'] AS turnover, number['open_interest'] AS open_interest,
           TRY_CAST(number['funding_rate'] AS FLOAT) AS funding_rate
    FROM lines
)
SELECT file_name, line_no,
       CASE WHEN is_complete IS NOT TRUE THEN 'missing_columns' WHEN ts IS NULL THEN 'bad_time'
            WHEN close > 0 THEN 'ok' ELSE 'bad_close' END AS verdict,
       * EXCLUDE (file_name, line_no, is_complete)
FROM typed
