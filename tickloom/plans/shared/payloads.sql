-- The messages of all three topics, with the fields of their JSON objects.
WITH envelopes AS (
    SELECT 'ticks' AS topic, * FROM tick_messages
    UNION ALL SELECT 'stats', * FROM moving_messages
    UNION ALL SELECT 'scores', * FROM zscore_messages
), documents AS (
    SELECT topic, message_id, partition_no, make_timestamp(epoch_us(received_at)) AS received_at,
           TRY_CAST(try(decode(payload)) AS JSON) AS body
    FROM envelopes
)
SELECT *,
       coalesce(json_type(body) = 'OBJECT', false) AS is_object,
       CASE WHEN json_type(body, '$.symbol') = 'VARCHAR' THEN body ->> '$.symbol' END AS symbol,
       CASE WHEN json_type(body, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN TRY_CAST(body ->> '$.price' AS DOUBLE) END AS price,
       body ->> if(topic = 'ticks', '$.event_time', '$.timestamp') AS time_text,
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}(Z|[+-]\d\d:\d\d)')
            THEN make_timestamp(epoch_us(TRY_CAST(time_text AS TIMESTAMPTZ))) END AS event_time
FROM documents
