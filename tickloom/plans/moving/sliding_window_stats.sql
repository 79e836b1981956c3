-- uses: ticks, ladder
WITH memberships AS (
    SELECT symbol, price, window_name, length, time_bucket(INTERVAL 10 SECOND, event_time) AS pane,
           unnest(generate_series(pane + INTERVAL 10 SECOND, pane + length, INTERVAL 10 SECOND)) AS window_end
    FROM ticks, ladder
)
SELECT symbol, window_name, window_end, window_end - length AS window_start, count(*) AS tick_count,
       avg(price) AS avg_price, stddev_samp(price) * (min(price) < max(price))::INTEGER AS std_price
FROM memberships
GROUP BY ALL
