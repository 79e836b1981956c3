-- uses: entries, topic_ticks, ladder
WITH published AS (
    SELECT *
    FROM entries JOIN ladder USING (window_name)
    WHERE topic = 'stats' AND symbol IS NOT NULL AND event_time IS NOT NULL
    QUALIFY entry_no = min(entry_no) OVER (PARTITION BY message_id, window_name)
)
SELECT published.message_id, window_name, avg_price AS published_avg, count(price) AS tick_count,
       avg(price) AS recomputed_avg,
       CASE WHEN published_avg IS NULL OR recomputed_avg IS NULL THEN 'unknown'
            WHEN abs(published_avg - recomputed_avg) > 0.0001 * recomputed_avg THEN 'drift'
            ELSE 'close' END AS verdict
FROM published
LEFT JOIN topic_ticks AS tick
    ON tick.symbol = published.symbol
    AND tick.event_time >= published.event_time - length AND tick.event_time < published.event_time
GROUP BY published.message_id, window_name, avg_price
