-- uses: tick_moves
SELECT tick_id, symbol, event_time,
       coalesce((higher_us + 500) // 1000 / 1000, 20) AS higher_window,
       coalesce((lower_us + 500) // 1000 / 1000, 20) AS lower_window
FROM tick_moves
