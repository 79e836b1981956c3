WITH polls AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(polled_at)) AS polled_at) FROM poll_responses
)
SELECT requested_symbol, date_trunc('minute', polled_at) AS minute_start, count(*) AS poll_count,
       count(*) FILTER (status_code = 200) AS ok_count,
       count(*) FILTER (status_code IS NULL) AS timeout_count,
       count(*) FILTER (status_code <> 200) AS error_count,
       count(DISTINCT time_bucket(INTERVAL 100 MILLISECOND, polled_at)) FILTER (status_code = 200) AS slots_served,
       avg(latency_ms) AS avg_latency_ms, max(latency_ms) AS max_latency_ms
FROM polls
GROUP BY ALL
