-- uses: entries
SELECT message_id, entry_no, event_time AS window_end, symbol, window_name, avg_price, std_price
FROM entries
WHERE topic = 'stats'
