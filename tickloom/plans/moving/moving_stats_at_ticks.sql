-- uses: tick_windows
SELECT DISTINCT ON (symbol, slot, window_name) symbol, slot AS window_end, window_name, tick_count, avg_price, std_price
FROM tick_windows
WHERE tick_count > 0
