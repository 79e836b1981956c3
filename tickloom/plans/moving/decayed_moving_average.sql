-- uses: ticks
WITH weights AS (
    SELECT moment.symbol, moment.event_time, tick.price,
           pow(0.5, epoch_us(moment.event_time - tick.event_time) / 60e6) AS weight
    FROM (SELECT DISTINCT symbol, event_time FROM ticks) AS moment
    JOIN ticks AS tick ON tick.symbol = moment.symbol AND tick.event_time <= moment.event_time
)
SELECT symbol, event_time, sum(weight) AS total_weight, sum(weight * price) / sum(weight) AS avg_price
FROM weights
GROUP BY ALL
