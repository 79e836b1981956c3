-- uses: ticks
SELECT tick.tick_id, count(later.tick_id) AS follower_count, min(later.price) AS min_price,
       max(later.price) AS max_price, last(later.price ORDER BY later.event_time, later.tick_id) AS last_price
FROM ticks AS tick
LEFT JOIN ticks AS later
    ON later.symbol = tick.symbol
    AND later.event_time > tick.event_time AND later.event_time <= tick.event_time + INTERVAL 20 SECOND
GROUP BY ALL
