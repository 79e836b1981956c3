-- uses: eager_waits
SELECT message_id, symbol, event_time, higher_window, lower_window FROM eager_waits
