-- uses: timely_ticks
SELECT symbol, date_trunc('minute', event_time) AS bar_start,
       first(price ORDER BY event_time, message_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY event_time, message_id) AS close_price, avg(price) AS avg_price, count(*) AS tick_count
FROM timely_ticks
GROUP BY ALL
