-- uses: ticks
WITH lags AS (
    SELECT symbol, epoch_us(max(event_time) OVER (ORDER BY received_at, tick_id) - event_time) / 1e6 AS lag_s FROM ticks
)
SELECT symbol, allowance_s, count(*) AS tick_count, count(*) FILTER (lag_s > allowance_s) AS late_count,
       max(lag_s) AS max_lag_s
FROM lags, unnest([1, 2, 5, 10, 30, 60]) AS allowances (allowance_s)
GROUP BY ALL
