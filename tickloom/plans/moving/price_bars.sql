-- uses: ticks, ladder
SELECT symbol, window_name, time_bucket(length, event_time) AS bar_start,
       first(price ORDER BY event_time, tick_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY event_time, tick_id) AS close_price, avg(price) AS avg_price, count(*) AS tick_count
FROM ticks, ladder
GROUP BY ALL
