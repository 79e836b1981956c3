-- uses: finite_scores
WITH readings AS (
    SELECT window_name, date_trunc('minute', event_time) AS minute_start, symbol,
           last(zscore_price ORDER BY event_time, zscore_price) AS reading
    FROM finite_scores
    GROUP BY ALL
)
SELECT window_name, minute_start, count(*) AS symbol_count, count(*) FILTER (reading >= 2) AS high_count,
       count(*) FILTER (reading <= -2) AS low_count, median(reading) AS median_zscore
FROM readings
GROUP BY ALL
