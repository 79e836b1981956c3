WITH answers AS (
    SELECT DISTINCT poll_id, polled_at, TRY_CAST(response_body AS JSON) AS body FROM poll_responses WHERE status_code = 200
)
SELECT poll_id, body ->> '$.symbol' AS symbol, TRY_CAST(trim(body ->> '$.price') AS DOUBLE) AS price,
       time_bucket(INTERVAL 100 MILLISECOND, make_timestamp(epoch_us(polled_at))) AS event_time
FROM answers
WHERE json_type(body, '$.symbol') = 'VARCHAR'
  AND regexp_full_match(body ->> '$.price', ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
  AND isfinite(price)
