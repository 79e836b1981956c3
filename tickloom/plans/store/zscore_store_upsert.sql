-- uses: stored, entries, ladder
WITH updates AS (
    SELECT event_time, symbol, window_name, zscore_price, message_id
    FROM entries SEMI JOIN ladder USING (window_name)
    WHERE topic = 'scores' AND symbol IS NOT NULL AND event_time IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY event_time, symbol, window_name ORDER BY received_at DESC, message_id DESC) = 1
)
SELECT * FROM updates
UNION ALL
SELECT *, NULL FROM stored ANTI JOIN updates USING (event_time, symbol, window_name)
