-- uses: timely_ticks, entries
WITH timely_stats AS (
    SELECT * FROM entries WHERE topic = 'stats' AND received_at <= event_time + INTERVAL 20 SECOND
)
SELECT message_id, symbol, event_time, price, epoch_us(event_time) % 100000 = 0 AS on_grid
FROM timely_ticks ANTI JOIN timely_stats USING (symbol, event_time)
