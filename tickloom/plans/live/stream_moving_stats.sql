-- uses: timely_ticks, ladder
WITH ends AS (
    SELECT DISTINCT symbol, time_bucket(INTERVAL 100 MILLISECOND, event_time) + step * INTERVAL 100 MILLISECOND AS moment
    FROM timely_ticks, generate_series(1, 300) AS steps (step)
), moments AS (
    SELECT symbol, moment, NULL AS price FROM ends UNION ALL SELECT symbol, event_time, price FROM timely_ticks
), windows AS (
    SELECT symbol, moment AS window_end, window_name, avg(price) OVER past AS avg_price,
           stddev_samp(price) OVER past * (min(price) OVER past < max(price) OVER past)::INTEGER AS std_price
    FROM moments, ladder
    WINDOW past AS (
        PARTITION BY symbol, window_name ORDER BY moment
        RANGE BETWEEN length PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
    QUALIFY price IS NULL
)
SELECT symbol, window_end,
       any_value(avg_price) FILTER (window_name = '30s') AS avg_30s,
       any_value(std_price) FILTER (window_name = '30s') AS std_30s,
       any_value(avg_price) FILTER (window_name = '1m') AS avg_1m,
       any_value(std_price) FILTER (window_name = '1m') AS std_1m,
       any_value(avg_price) FILTER (window_name = '5m') AS avg_5m,
       any_value(std_price) FILTER (window_name = '5m') AS std_5m,
       any_value(avg_price) FILTER (window_name = '15m') AS avg_15m,
       any_value(std_price) FILTER (window_name = '15m') AS std_15m,
       any_value(avg_price) FILTER (window_name = '30m') AS avg_30m,
       any_value(std_price) FILTER (window_name = '30m') AS std_30m,
       any_value(avg_price) FILTER (window_name = '1h') AS avg_1h,
       any_value(std_price) FILTER (window_name = '1h') AS std_1h
FROM windows
GROUP BY ALL
