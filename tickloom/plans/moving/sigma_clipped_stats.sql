-- uses: ticks
WITH RECURSIVE passes AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, count(*) AS tick_count,
           0 AS rounds, list(price) AS prices
    FROM ticks
    GROUP BY ALL
    UNION ALL
    SELECT symbol, window_start, tick_count, rounds + 1,
           [price FOR price IN prices IF round(abs(price - mean) / deviation, 4) <= 3] AS kept
    FROM (SELECT *, list_avg(prices) AS mean, list_stddev_samp(prices) AS deviation FROM passes)
    WHERE list_min(prices) < list_max(prices) AND len(kept) < len(prices)
)
SELECT symbol, window_start, tick_count, len(prices) AS kept_count, rounds, list_avg(prices) AS avg_price,
       list_stddev_samp(prices) * (list_min(prices) < list_max(prices))::INTEGER AS std_price
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY symbol, window_start)
