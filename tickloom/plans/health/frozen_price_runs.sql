-- uses: ticks
WITH linked AS (
    SELECT *, price = lag(price) OVER in_order
              AND event_time <= lag(event_time) OVER in_order + INTERVAL 30 SECOND AS continues
    FROM ticks
    WINDOW in_order AS (PARTITION BY symbol ORDER BY event_time, tick_id)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT true) OVER (PARTITION BY symbol ORDER BY event_time, tick_id) AS run
    FROM linked
)
SELECT symbol, min(event_time) AS started_at, max(event_time) AS ended_at, price, count(*) AS tick_count
FROM numbered
GROUP BY symbol, run, price
HAVING ended_at >= started_at + INTERVAL 30 SECOND
