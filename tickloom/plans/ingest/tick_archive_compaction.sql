-- uses: ticks
SELECT min(tick_id) AS tick_id, event_time::DATE AS event_date, symbol, price, event_time, count(*) AS copies
FROM ticks
GROUP BY ALL
