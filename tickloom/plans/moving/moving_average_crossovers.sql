-- uses: tick_windows
WITH means AS (
    SELECT symbol, slot AS event_time,
           any_value(avg_price) FILTER (window_name = '1m') AS avg_1m,
           any_value(avg_price) FILTER (window_name = '15m') AS avg_15m
    FROM tick_windows
    GROUP BY ALL
)
SELECT symbol, event_time, if(avg_1m > avg_15m, 'up', 'down') AS direction, avg_1m, avg_15m
FROM means
WHERE abs(avg_1m / avg_15m - 1) > 1e-9
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY event_time)
