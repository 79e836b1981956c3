-- uses: payloads
WITH texts AS (
    SELECT message_id, received_at, symbol, price,
           body ->> if(json_type(body, '$.event_time') = 'VARCHAR', '$.event_time', '$.timestamp') AS written
    FROM payloads
    WHERE topic = 'ticks' AND isfinite(price)
)
SELECT * EXCLUDE (written),
       make_timestamp(epoch_us(TRY_CAST(regexp_replace(written, '(T[0-9:.]*)$', '\1Z') AS TIMESTAMPTZ))) AS event_time
FROM texts
WHERE regexp_full_match(written, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
  AND event_time IS NOT NULL
