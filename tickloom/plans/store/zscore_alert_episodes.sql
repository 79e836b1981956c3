-- uses: finite_scores
WITH instants AS (
    SELECT symbol, window_name, event_time, max(abs(zscore_price)) AS level FROM finite_scores GROUP BY ALL
), linked AS (
    SELECT *, lag(level) OVER in_order >= 3 AND event_time <= lag(event_time) OVER in_order + INTERVAL 30 SECOND AS continues
    FROM instants
    WINDOW in_order AS (PARTITION BY symbol, window_name ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT true) OVER (PARTITION BY symbol, window_name ORDER BY event_time) AS episode
    FROM linked
    WHERE level >= 3
)
SELECT symbol, window_name, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS instant_count, max(level) AS peak
FROM numbered
GROUP BY symbol, window_name, episode
