-- uses: finite_scores, ladder
WITH greatest_scores AS (
    SELECT symbol, event_time, window_name, length, max(zscore_price) AS score
    FROM finite_scores JOIN ladder USING (window_name)
    GROUP BY ALL
)
SELECT symbol, x.window_name AS short_window, y.window_name AS long_window, count(*) AS instant_count,
       CASE WHEN min(x.score) < max(x.score) AND min(y.score) < max(y.score) THEN corr(x.score, y.score) END AS correlation
FROM greatest_scores AS x JOIN greatest_scores AS y USING (symbol, event_time)
WHERE x.length < y.length
GROUP BY ALL
