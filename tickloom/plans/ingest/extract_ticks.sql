-- uses: poll_ticks
SELECT poll_id, symbol, price, strftime(event_time, '%Y-%m-%dT%H:%M:%S.%g+00:00') AS event_time FROM poll_ticks
