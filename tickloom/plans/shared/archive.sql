SELECT tick_id, symbol, price,
       make_timestamp(epoch_us(event_time)) AS event_time,
       make_timestamp(epoch_us(received_at)) AS received_at,
       coalesce(symbol IS NOT NULL AND event_time IS NOT NULL AND isfinite(price) AND price > 0, false) AS is_valid
FROM price_ticks
