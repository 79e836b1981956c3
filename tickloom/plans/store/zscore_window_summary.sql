-- uses: placed_scores
SELECT symbol, window_name, date_trunc('hour', event_time) AS hour_start, count(*) AS row_count,
       count(*) - count(score) AS missing_count, count(*) FILTER (score = 0) AS zero_count,
       count(*) FILTER (abs(score) >= 3) AS extreme_count, avg(score) AS avg_zscore, stddev_samp(score) AS std_zscore
FROM (SELECT *, if(isfinite(zscore_price), zscore_price, NULL) AS score FROM placed_scores)
GROUP BY ALL
