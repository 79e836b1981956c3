-- uses: archive
SELECT tick_id, symbol, price, event_time
FROM archive
WHERE event_time IS NOT NULL AND NOT isnan(price)
QUALIFY event_time >= max(event_time) OVER () - INTERVAL 20 SECOND
