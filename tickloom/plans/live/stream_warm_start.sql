-- uses: ticks, timely_ticks, ladder
WITH handed_over AS (
    SELECT tick_id AS source_id, symbol, slot, price FROM ticks
    WHERE event_time < TIMESTAMPTZ '2024-05-15 00:00:00+00:00'
    UNION ALL
    SELECT message_id, symbol, time_bucket(INTERVAL 100 MILLISECOND, event_time), price FROM timely_ticks
    WHERE event_time >= TIMESTAMPTZ '2024-05-15 00:00:00+00:00'
), windows AS (
    SELECT *, count(*) OVER past AS tick_count,
           CASE WHEN tick_count > 1 AND min(price) OVER past = max(price) OVER past THEN 0
                ELSE (price - avg(price) OVER past) / stddev_samp(price) OVER past END AS zscore_price
    FROM handed_over, ladder
    WINDOW past AS (
        PARTITION BY symbol, window_name ORDER BY slot
        RANGE BETWEEN length PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT source_id, symbol, slot AS event_time, window_name, zscore_price
FROM windows
QUALIFY min(tick_count) OVER (PARTITION BY symbol, slot) > 0
