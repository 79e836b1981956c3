-- uses: entries, ladder
WITH RECURSIVE extremes AS (
    SELECT symbol, window_name, event_time, max(abs(zscore_price)) AS peak
    FROM entries SEMI JOIN ladder USING (window_name)
    WHERE topic = 'scores' AND symbol IS NOT NULL AND isfinite(zscore_price)
      AND received_at <= event_time + INTERVAL 30 SECOND
    GROUP BY ALL
    HAVING peak >= 3
), alerts AS (
    SELECT symbol, window_name, min(event_time) AS event_time FROM extremes GROUP BY ALL
    UNION ALL
    SELECT symbol, window_name, min(extremes.event_time)
    FROM alerts JOIN extremes USING (symbol, window_name)
    WHERE extremes.event_time >= alerts.event_time + INTERVAL 60 SECOND
    GROUP BY ALL
)
SELECT * FROM extremes SEMI JOIN alerts USING (symbol, window_name, event_time)
