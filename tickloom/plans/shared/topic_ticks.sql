-- uses: payloads
SELECT message_id, partition_no, received_at, symbol, price, event_time
FROM payloads
WHERE topic = 'ticks' AND symbol IS NOT NULL AND isfinite(price) AND price > 0 AND event_time IS NOT NULL
