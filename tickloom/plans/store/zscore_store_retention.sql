-- uses: stored
SELECT 'minute' AS tier, symbol, window_name, date_trunc('minute', event_time) AS event_time, avg(score) AS zscore_price,
       count(*) AS row_count, count(score) AS score_count, min(score) AS min_zscore, max(score) AS max_zscore
FROM (SELECT *, CASE WHEN isfinite(zscore_price) THEN zscore_price END AS score FROM stored WHERE event_time < '2024-05-13')
GROUP BY ALL
UNION ALL
SELECT 'raw', symbol, window_name, event_time, zscore_price, 1, NULL, NULL, NULL
FROM stored
WHERE event_time IS NULL OR event_time >= '2024-05-13'
