-- uses: tick_windows
SELECT tick_id, window_name, min_price, max_price,
       CASE WHEN price > max_price THEN 'high' WHEN price < min_price THEN 'low' ELSE 'none' END AS breakout
FROM tick_windows
WHERE tick_count > 0
