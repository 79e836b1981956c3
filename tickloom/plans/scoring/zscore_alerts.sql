-- uses: tick_scores
WITH hits AS (SELECT *, round(abs(zscore_price), 4) >= 3 AS is_hit FROM tick_scores)
SELECT tick_id, symbol, slot AS event_time, price, (count(*) FILTER (is_hit))::INTEGER AS windows_hit,
       arg_max(window_name, length) FILTER (is_hit) AS longest_window, max(abs(zscore_price)) AS peak
FROM hits
GROUP BY ALL
HAVING windows_hit > 0
