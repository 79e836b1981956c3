-- uses: archive
WITH judged AS (
    SELECT *, received_at > event_time + INTERVAL 10 SECOND AS is_late,
           count(*) FILTER (is_valid AND NOT is_late) OVER (
               PARTITION BY symbol ORDER BY event_time
               RANGE BETWEEN INTERVAL 30 SECOND PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS history
    FROM archive
)
SELECT tick_id, symbol, event_time,
       CASE WHEN NOT is_valid THEN 'invalid'
            WHEN is_late THEN 'late'
            WHEN epoch_us(event_time) % 100000 <> 0 THEN 'off_grid'
            WHEN history = 0 THEN 'no_history' END AS reason
FROM judged
WHERE reason IS NOT NULL
