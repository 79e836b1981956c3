-- uses: ticks
SELECT symbol, slot AS slot_start, count(*) AS tick_count, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS avg_price, last(price ORDER BY event_time, tick_id) AS last_price
FROM ticks
GROUP BY ALL
