-- uses: entries, ladder
SELECT event_time, symbol, window_name, zscore_price
FROM entries SEMI JOIN ladder USING (window_name)
WHERE topic = 'scores'
