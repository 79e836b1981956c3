-- uses: ticks
SELECT symbol, lag(event_time) OVER in_order AS gap_start, event_time AS gap_end,
       epoch_us(gap_end - gap_start) / 1e6 AS gap_s, lag(price) OVER in_order AS price_before, price AS price_after
FROM ticks
WINDOW in_order AS (PARTITION BY symbol ORDER BY event_time, tick_id)
QUALIFY gap_s > 30
