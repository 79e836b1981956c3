-- uses: timely_ticks
SELECT DISTINCT symbol, event_time, price, event_time::DATE AS event_date FROM timely_ticks
