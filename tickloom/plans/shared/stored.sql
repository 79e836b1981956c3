SELECT make_timestamp(epoch_us(event_time)) AS event_time, symbol, window_name, zscore_price FROM zscore_rows
