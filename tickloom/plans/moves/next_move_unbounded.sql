-- uses: ticks
SELECT tick.tick_id, tick.symbol, tick.event_time,
       min(later.event_time) FILTER (later.price > tick.price) AS higher_at,
       min(later.event_time) FILTER (later.price < tick.price) AS lower_at
FROM ticks AS tick
LEFT JOIN ticks AS later ON later.symbol = tick.symbol AND later.event_time > tick.event_time
GROUP BY ALL
