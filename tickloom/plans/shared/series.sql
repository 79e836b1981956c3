SELECT event_id, event_type AS symbol, value AS price, make_timestamp(epoch_us(ts)) AS event_time
FROM events
WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value) AND value > 0
