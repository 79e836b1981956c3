-- uses: placed_scores, ladder
SELECT symbol, event_time,
       list({'window': window_name, 'zscore_price': zscore_price} ORDER BY length, zscore_price NULLS LAST) AS zscores
FROM placed_scores JOIN ladder USING (window_name)
GROUP BY ALL
