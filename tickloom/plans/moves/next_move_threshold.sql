-- uses: ticks
SELECT tick.tick_id,
       min(later.event_time) FILTER (later.price >= tick.price * 1.0005::DOUBLE) AS up_at,
       min(later.event_time) FILTER (later.price <= tick.price * 0.9995::DOUBLE) AS down_at,
       CASE WHEN up_at = down_at THEN 'both'
            WHEN up_at = least(up_at, down_at) THEN 'up'
            WHEN down_at IS NOT NULL THEN 'down'
            ELSE 'none' END AS first_side
FROM ticks AS tick
LEFT JOIN ticks AS later
    ON later.symbol = tick.symbol
    AND later.event_time > tick.event_time AND later.event_time <= tick.event_time + INTERVAL 5 MINUTE
GROUP BY tick.tick_id
