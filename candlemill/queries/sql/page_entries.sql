-- The first entry per endpoint, symbol and time of the accepted exchange replies.
WITH replies AS (SELECT page_id, symbol, endpoint, TRY_CAST(body AS JSON) AS reply FROM api_pages),
lists AS (SELECT *, (reply -> 'result' -> 'list')::JSON[] AS entries FROM replies WHERE (reply ->> 'retCode') = '0'),
listed AS (SELECT page_id, symbol, endpoint, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM lists)
SELECT symbol, endpoint, entry,
       epoch_ms(TRY_CAST(IF(endpoint = 'kline', entry ->> 0, entry ->> 'timestamp') AS BIGINT))::TIMESTAMPTZ AS ts
FROM listed
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY endpoint, symbol, ts ORDER BY page_id, place) = 1
