-- uses: ticks
SELECT symbol, date_trunc('second', event_time) AS close_time, date_trunc('hour', event_time) AS hour_start,
       last(price ORDER BY event_time, tick_id) AS price
FROM ticks
GROUP BY ALL
