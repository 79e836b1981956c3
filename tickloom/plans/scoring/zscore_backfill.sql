-- uses: tick_scores
SELECT tick_id, window_name, symbol, slot AS event_time, zscore_price FROM tick_scores
