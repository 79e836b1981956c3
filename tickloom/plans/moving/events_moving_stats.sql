-- uses: series, sparse_ladder
WITH ends AS (
    SELECT DISTINCT symbol, time_bucket(INTERVAL 10 MINUTE, event_time) + step * INTERVAL 10 MINUTE AS moment
    FROM series, generate_series(1, 3) AS steps (step)
), moments AS (
    SELECT symbol, moment, NULL AS price FROM ends UNION ALL SELECT symbol, event_time, price FROM series
), windows AS (
    SELECT symbol, moment AS window_end, window_name, avg(price) OVER past AS avg_price,
           stddev_samp(price) OVER past * (min(price) OVER past < max(price) OVER past)::INTEGER AS std_price
    FROM moments, sparse_ladder
    WINDOW past AS (
        PARTITION BY symbol, window_name ORDER BY moment
        RANGE BETWEEN length PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
    QUALIFY price IS NULL
)
SELECT symbol, window_end,
       any_value(avg_price) FILTER (window_name = '30m') AS avg_30m,
       any_value(std_price) FILTER (window_name = '30m') AS std_30m,
       any_value(avg_price) FILTER (window_name = '1h') AS avg_1h,
       any_value(std_price) FILTER (window_name = '1h') AS std_1h,
       any_value(avg_price) FILTER (window_name = '6h') AS avg_6h,
       any_value(std_price) FILTER (window_name = '6h') AS std_6h
FROM windows
GROUP BY ALL
