-- uses: topic_ticks
SELECT symbol, event_time, price, message_id, count(*) OVER (PARTITION BY symbol) AS tick_count
FROM topic_ticks
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, message_id DESC) = 1
