-- uses: payloads
-- The list entries of the statistics topic and of the score topic.
WITH lists AS (
    SELECT *, json_extract(body -> if(topic = 'stats', '$.windows', '$.zscores'), '$[*]') AS list
    FROM payloads
    WHERE topic <> 'ticks'
), elements AS (
    SELECT topic, message_id, received_at, symbol, event_time,
           unnest(list) AS entry, (generate_subscripts(list, 1) - 1)::INTEGER AS entry_no
    FROM lists
)
SELECT * EXCLUDE (entry),
       CASE WHEN json_type(entry, '$.window') = 'VARCHAR' THEN entry ->> '$.window' END AS window_name,
       TRY_CAST((entry -> '$.avg_price')::VARCHAR AS DOUBLE) AS avg_price,
       TRY_CAST((entry -> '$.std_price')::VARCHAR AS DOUBLE) AS std_price,
       TRY_CAST((entry -> '$.zscore_price')::VARCHAR AS DOUBLE) AS zscore_price
FROM elements
