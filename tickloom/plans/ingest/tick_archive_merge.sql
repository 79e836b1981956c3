-- uses: archive, topic_ticks
SELECT 'archive' AS origin, tick_id AS source_id, symbol, price, event_time, received_at FROM archive
UNION ALL
SELECT 'topic', message_id, symbol, price, event_time, received_at
FROM topic_ticks ANTI JOIN archive USING (symbol, price, event_time)
QUALIFY row_number() OVER (PARTITION BY symbol, price, event_time ORDER BY message_id) = 1
