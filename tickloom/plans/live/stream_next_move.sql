-- uses: lenient_ticks
WITH timely AS (
    SELECT * FROM lenient_ticks WHERE received_at <= event_time + INTERVAL 10 SECOND
), seen AS (
    SELECT tick.*, later.price AS later_price, (epoch_us(later.event_time - tick.event_time) + 500) // 1000 / 1000 AS wait
    FROM timely AS tick
    LEFT JOIN timely AS later
        ON later.symbol = tick.symbol
        AND later.event_time > tick.event_time AND later.event_time <= tick.event_time + INTERVAL 20 SECOND
)
SELECT message_id, symbol, event_time,
       coalesce(min(wait) FILTER (later_price > price), 20) AS higher_window,
       coalesce(min(wait) FILTER (later_price < price), 20) AS lower_window
FROM seen
GROUP BY ALL
