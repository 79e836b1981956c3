-- uses: series
WITH seen AS (
    SELECT point.*, later.price AS later_price, (epoch_us(later.event_time - point.event_time) + 500) // 1000 / 1000 AS wait
    FROM (SELECT *, row_number() OVER () AS row_no FROM series) AS point
    LEFT JOIN series AS later
        ON later.symbol = point.symbol
        AND later.event_time > point.event_time AND later.event_time <= point.event_time + INTERVAL 1 HOUR
)
SELECT event_id, symbol, event_time,
       coalesce(min(wait) FILTER (later_price > price), 3600) AS higher_window,
       coalesce(min(wait) FILTER (later_price < price), 3600) AS lower_window
FROM seen
GROUP BY row_no, event_id, symbol, event_time
