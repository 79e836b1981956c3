-- uses: archive
SELECT *, time_bucket(INTERVAL 100 MILLISECOND, event_time) AS slot,
       received_at > event_time + INTERVAL 10 SECOND AS is_late
FROM archive
WHERE is_valid
