-- uses: poll_ticks
WITH ends AS (
    SELECT DISTINCT symbol, event_time + to_milliseconds(100 * step) AS event_time
    FROM poll_ticks, range(1, 301) AS steps(step) WHERE price > 0
), waits AS (
    SELECT a.symbol, a.event_time, 1 AS ticks,
           coalesce(epoch(min(b.event_time) FILTER (b.price > a.price) - a.event_time), 20) AS higher,
           coalesce(epoch(min(b.event_time) FILTER (b.price < a.price) - a.event_time), 20) AS lower
    FROM poll_ticks a LEFT JOIN poll_ticks b
      ON a.symbol = b.symbol AND b.event_time > a.event_time AND b.event_time <= a.event_time + INTERVAL 20 SECOND
    GROUP BY a.poll_id, a.symbol, a.event_time
), records AS (
    FROM waits
    UNION ALL BY NAME SELECT *, 1 AS stats FROM ends
    UNION ALL BY NAME
    SELECT symbol, event_time, 1 AS instants, 6 * count(*) AS kept
    FROM poll_ticks JOIN ends USING (symbol, event_time) WHERE price > 0 GROUP BY ALL
)
SELECT symbol, date_trunc('minute', event_time) AS minute_start, count(ticks) AS tick_count, count(stats) AS stats_count,
       count(instants) AS scored_instants, coalesce(sum(kept), 0)::BIGINT AS stored_rows,
       coalesce(sum(higher), 0) AS higher_seconds, coalesce(sum(lower), 0) AS lower_seconds
FROM records
GROUP BY ALL
