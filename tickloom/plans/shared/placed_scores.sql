-- uses: stored
SELECT * FROM stored WHERE symbol IS NOT NULL AND event_time IS NOT NULL
