-- uses: ticks, ladder
SELECT ticks.*, window_name, length,
       count(*) OVER past AS tick_count,
       count(*) FILTER (is_late) OVER past AS late_ticks,
       min(price) OVER past AS min_price,
       max(price) OVER past AS max_price,
       avg(price) OVER past AS avg_price,
       CASE WHEN tick_count > 1 AND min_price = max_price THEN 0 ELSE stddev_samp(price) OVER past END AS std_price,
       CASE WHEN std_price = 0 THEN 0 ELSE (price - avg_price) / std_price END AS zscore_price
FROM ticks, ladder
WINDOW past AS (
    PARTITION BY symbol, window_name ORDER BY slot
    RANGE BETWEEN length PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
