-- uses: series, sparse_ladder
WITH windows AS (
    SELECT *, count(*) OVER past AS point_count,
           CASE WHEN point_count > 1 AND min(price) OVER past = max(price) OVER past THEN 0
                ELSE (price - avg(price) OVER past) / stddev_samp(price) OVER past END AS zscore
    FROM series, sparse_ladder
    WINDOW past AS (
        PARTITION BY symbol, window_name ORDER BY event_time
        RANGE BETWEEN length PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT event_id, symbol, event_time, window_name, zscore
FROM windows
QUALIFY min(point_count) OVER (PARTITION BY symbol, event_time) > 0
