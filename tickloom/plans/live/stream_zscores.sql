-- uses: timely_ticks, entries
SELECT event_time, symbol, window_name,
       CASE WHEN std_price = 0 THEN 0 ELSE (price - avg_price) / std_price END AS zscore_price
FROM timely_ticks JOIN entries USING (symbol, event_time)
WHERE topic = 'stats' AND entries.received_at <= event_time + INTERVAL 20 SECOND
