-- uses: tick_scores
WITH waits AS (
    SELECT tick.tick_id,
           epoch_us(min(later.slot) FILTER (later.price > tick.price) - tick.slot) / 1e6 AS higher_s,
           epoch_us(min(later.slot) FILTER (later.price < tick.price) - tick.slot) / 1e6 AS lower_s
    FROM ticks AS tick
    JOIN ticks AS later
        ON later.symbol = tick.symbol AND later.slot > tick.slot AND later.slot <= tick.slot + INTERVAL 20 SECOND
    GROUP BY tick.tick_id, tick.slot
)
SELECT symbol, window_name, greatest(-3, least(3, trunc(round(zscore_price, 4))))::INTEGER AS band, count(*) AS tick_count,
       avg(coalesce(higher_s, 20)) AS avg_higher_window, avg(coalesce(lower_s, 20)) AS avg_lower_window
FROM tick_scores
LEFT JOIN waits USING (tick_id)
WHERE zscore_price IS NOT NULL
GROUP BY ALL
