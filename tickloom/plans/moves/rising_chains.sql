-- uses: ticks
WITH RECURSIVE steps AS (
    SELECT tick.tick_id, first(later.tick_id ORDER BY later.event_time, later.price DESC, later.tick_id) AS successor
    FROM ticks AS tick
    JOIN ticks AS later
        ON later.symbol = tick.symbol AND later.price > tick.price
        AND later.event_time > tick.event_time AND later.event_time <= tick.event_time + INTERVAL 20 SECOND
    GROUP BY ALL
), chains AS (
    SELECT tick_id, 0::BIGINT AS hops, tick_id AS end_tick_id, event_time AS end_time, price AS end_price
    FROM ticks ANTI JOIN steps USING (tick_id)
    UNION ALL
    SELECT steps.tick_id, hops + 1, end_tick_id, end_time, end_price
    FROM steps JOIN chains ON chains.tick_id = steps.successor
)
SELECT * FROM chains
