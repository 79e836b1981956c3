-- uses: finite_scores
SELECT symbol, window_name, event_time::DATE AS event_date,
       row_number() OVER (
           PARTITION BY symbol, window_name, event_date
           ORDER BY abs(zscore_price) DESC, event_time, zscore_price DESC)::INTEGER AS rank_no,
       event_time, zscore_price
FROM (SELECT DISTINCT * FROM finite_scores)
QUALIFY rank_no <= 10
