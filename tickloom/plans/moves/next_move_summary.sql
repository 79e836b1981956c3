-- uses: tick_moves
SELECT symbol, date_trunc('hour', event_time) AS hour_start, count(*) AS tick_count,
       count(higher_us) FILTER (lower_us IS NULL OR higher_us < lower_us) AS up_first,
       count(lower_us) FILTER (higher_us IS NULL OR lower_us < higher_us) AS down_first,
       count(*) FILTER (higher_us = lower_us) AS both_at_once,
       count(*) FILTER (higher_us IS NULL AND lower_us IS NULL) AS no_move,
       avg(coalesce(higher_us / 1e6, 20)) AS avg_higher_window,
       avg(coalesce(lower_us / 1e6, 20)) AS avg_lower_window
FROM tick_moves
GROUP BY ALL
