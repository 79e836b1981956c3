-- uses: poll_ticks, ladder
WITH windows AS (
    SELECT *, count(*) OVER past AS tick_count,
           CASE WHEN tick_count > 1 AND min(price) OVER past = max(price) OVER past THEN 0
                ELSE (price - avg(price) OVER past) / stddev_samp(price) OVER past END AS zscore_price
    FROM poll_ticks, ladder
    WHERE price > 0
    WINDOW past AS (
        PARTITION BY symbol, window_name ORDER BY event_time
        RANGE BETWEEN length PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT event_time, symbol, window_name, zscore_price
FROM windows
QUALIFY min(tick_count) OVER (PARTITION BY symbol, event_time) > 0
