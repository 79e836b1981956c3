-- uses: lenient_ticks
WITH batched AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, received_at) AS batch,
           max(event_time) OVER (ORDER BY batch GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM lenient_ticks
), seen AS (
    SELECT tick.*, later.price AS later_price, (epoch_us(later.event_time - tick.event_time) + 500) // 1000 / 1000 AS wait
    FROM batched AS tick
    LEFT JOIN batched AS later
        ON later.symbol = tick.symbol
        AND later.event_time > tick.event_time AND later.event_time <= tick.event_time + INTERVAL 20 SECOND
        AND later.batch <= tick.batch
        AND (later.batch = tick.batch OR later.event_time >= tick.newest_before - INTERVAL 20 SECOND)
)
SELECT message_id, symbol, event_time,
       coalesce(min(wait) FILTER (later_price > price), 20) AS higher_window,
       coalesce(min(wait) FILTER (later_price < price), 20) AS lower_window
FROM seen
GROUP BY ALL
