-- uses: tick_moves
WITH waits AS (
    SELECT symbol, 'higher' AS direction, higher_us AS wait_us FROM tick_moves
    UNION ALL SELECT symbol, 'lower', lower_us FROM tick_moves
)
SELECT symbol, direction, seconds::INTEGER AS horizon_s, count(*) AS tick_count,
       count(*) FILTER (wait_us <= seconds * 1000000) AS moved_count, moved_count / tick_count AS moved_share
FROM waits, generate_series(1, 20) AS horizons (seconds)
GROUP BY symbol, direction, seconds
