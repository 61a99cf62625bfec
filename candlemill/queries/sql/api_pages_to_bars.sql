WITH entries AS $page_entries,
cells AS (
    SELECT symbol, ts, bar.entry ->> 1 AS open, bar.entry ->> 2 AS high, bar.entry ->> 3 AS low,
           bar.entry ->> 4 AS close,
           bar.entry ->> 5 AS volume, bar.entry ->> 6 AS turnover, interest.entry ->> 'openInterest' AS open_interest
    FROM (FROM entries WHERE endpoint = 'kline') AS bar
    LEFT JOIN (FROM entries WHERE endpoint = 'open_interest') AS interest USING (symbol, ts)
),
rates AS (
    SELECT symbol, funding_ts AS ts, first(funding_rate ORDER BY settlement_id) AS funding_rate
    FROM funding_settlements GROUP BY ALL
),
numbers AS (
    SELECT symbol, ts, TRY_CAST(COLUMNS(* EXCLUDE (symbol, ts)) AS DOUBLE)
    FROM (FROM cells ASOF LEFT JOIN rates USING (symbol, ts))
)
SELECT symbol, ts, IF(isfinite(COLUMNS(* EXCLUDE (symbol, ts))), COLUMNS(* EXCLUDE (symbol, ts)), NULL) FROM numbers
