-- uses: topic_ticks, entries, ladder
WITH newest AS (
    SELECT symbol, event_time, max(message_id) AS stats_id FROM entries WHERE topic = 'stats' GROUP BY ALL
), first_entries AS (
    SELECT message_id AS stats_id, window_name, avg_price, std_price
    FROM entries
    WHERE topic = 'stats'
    QUALIFY row_number() OVER (PARTITION BY message_id, window_name ORDER BY entry_no) = 1
)
SELECT message_id, symbol, event_time, window_name,
       CASE WHEN std_price = 0 THEN 0 ELSE (price - avg_price) / std_price END AS zscore_price
FROM topic_ticks
JOIN newest USING (symbol, event_time)
JOIN ladder ON true
LEFT JOIN first_entries USING (stats_id, window_name)
