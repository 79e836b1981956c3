-- uses: placed_scores, ladder
WITH known AS (
    SELECT *, event_time::DATE AS event_date FROM placed_scores SEMI JOIN ladder USING (window_name)
), expected AS (
    SELECT symbol, event_date, ladder.window_name, count(DISTINCT event_time) AS all_instants FROM known, ladder GROUP BY ALL
), held AS (
    SELECT symbol, event_date, window_name, count(*) AS all_rows, count(DISTINCT event_time) AS instants,
           count(DISTINCT (event_time, zscore_price)) AS distinct_rows
    FROM known
    GROUP BY ALL
)
SELECT symbol, event_date, window_name, coalesce(all_rows, 0) AS row_count, coalesce(instants, 0) AS instant_count,
       all_instants - instant_count AS missing_instants, coalesce(all_rows - distinct_rows, 0) AS repeated_rows
FROM expected LEFT JOIN held USING (symbol, event_date, window_name)
