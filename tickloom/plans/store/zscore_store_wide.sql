-- uses: placed_scores, ladder
SELECT symbol, event_time,
       max(zscore_price) FILTER (isfinite(zscore_price) AND window_name = '30s') AS z_30s,
       max(zscore_price) FILTER (isfinite(zscore_price) AND window_name = '1m') AS z_1m,
       max(zscore_price) FILTER (isfinite(zscore_price) AND window_name = '5m') AS z_5m,
       max(zscore_price) FILTER (isfinite(zscore_price) AND window_name = '15m') AS z_15m,
       max(zscore_price) FILTER (isfinite(zscore_price) AND window_name = '30m') AS z_30m,
       max(zscore_price) FILTER (isfinite(zscore_price) AND window_name = '1h') AS z_1h
FROM placed_scores SEMI JOIN ladder USING (window_name)
GROUP BY ALL
HAVING count(DISTINCT window_name) = 6
