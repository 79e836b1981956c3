-- uses: timely_ticks
WITH linked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) + INTERVAL 30 SECOND AS opens
    FROM timely_ticks
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY event_time) AS session_no FROM linked
)
SELECT symbol, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS tick_count,
       min(price) AS min_price, max(price) AS max_price
FROM numbered
GROUP BY symbol, session_no
