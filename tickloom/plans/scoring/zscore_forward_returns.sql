-- uses: tick_windows
WITH signals AS (
    SELECT *, unnest([20, 60, 300]) AS horizon_s
    FROM tick_windows
    WHERE window_name = '5m' AND round(abs(zscore_price), 4) >= 2
), exits AS (
    SELECT signal.tick_id, signal.symbol, signal.price, if(zscore_price > 0, 'high', 'low') AS side, horizon_s,
           last(later.price ORDER BY later.slot, later.tick_id) AS exit_price
    FROM signals AS signal
    JOIN ticks AS later
        ON later.symbol = signal.symbol AND later.slot > signal.slot AND later.slot <= signal.slot + to_seconds(horizon_s)
    GROUP BY ALL
)
SELECT symbol, side, horizon_s, count(*) AS signal_count, count(*) FILTER (exit_price > price) AS gain_count,
       avg(exit_price / price) AS avg_growth
FROM exits
GROUP BY ALL
