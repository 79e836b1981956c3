-- uses: tick_windows
SELECT * FROM tick_windows QUALIFY min(tick_count) OVER (PARTITION BY tick_id) > 0
