-- uses: ticks
SELECT tick.tick_id, tick.symbol, tick.event_time,
       epoch_us(min(later.event_time) FILTER (later.price > tick.price) - tick.event_time) AS higher_us,
       epoch_us(min(later.event_time) FILTER (later.price < tick.price) - tick.event_time) AS lower_us
FROM ticks AS tick
LEFT JOIN ticks AS later
    ON later.symbol = tick.symbol
    AND later.event_time > tick.event_time AND later.event_time <= tick.event_time + INTERVAL 20 SECOND
GROUP BY tick.tick_id, tick.symbol, tick.event_time
