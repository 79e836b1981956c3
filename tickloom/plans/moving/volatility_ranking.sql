-- uses: closes
WITH returns AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY symbol, hour_start ORDER BY close_time)) AS change FROM closes
), hours AS (
    SELECT hour_start, symbol, count(*) AS return_count, sqrt(sum(change * change)) AS volatility
    FROM returns
    WHERE change IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY hour_start ORDER BY round(volatility, 10) DESC)::INTEGER AS rank_no FROM hours
