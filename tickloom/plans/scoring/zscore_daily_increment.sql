-- uses: tick_scores
SELECT tick_id, slot::DATE AS event_date, symbol, slot AS event_time,
       any_value(zscore_price) FILTER (window_name = '30s') AS z_30s,
       any_value(zscore_price) FILTER (window_name = '1m') AS z_1m,
       any_value(zscore_price) FILTER (window_name = '5m') AS z_5m,
       any_value(zscore_price) FILTER (window_name = '15m') AS z_15m,
       any_value(zscore_price) FILTER (window_name = '30m') AS z_30m,
       any_value(zscore_price) FILTER (window_name = '1h') AS z_1h
FROM tick_scores
WHERE slot::DATE = (SELECT max(slot)::DATE FROM ticks)
GROUP BY ALL
