-- uses: payloads
WITH judged AS (
    SELECT *, CASE WHEN NOT is_object THEN 'malformed'
                   WHEN symbol IS NULL THEN 'no_symbol'
                   WHEN price IS NULL OR NOT isfinite(price) OR price <= 0 THEN 'bad_price'
                   WHEN event_time IS NULL THEN 'bad_time'
                   ELSE 'ok' END AS verdict
    FROM payloads
    WHERE topic = 'ticks'
)
SELECT message_id, verdict,
       if(verdict = 'ok', symbol, NULL) AS symbol,
       if(verdict = 'ok', price, NULL) AS price,
       if(verdict = 'ok', event_time, NULL) AS event_time
FROM judged
