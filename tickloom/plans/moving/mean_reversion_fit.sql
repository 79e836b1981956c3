-- uses: closes
SELECT x.symbol, x.hour_start, count(*) AS pair_count, regr_slope(y.price, x.price) AS slope,
       CASE WHEN min(y.price) < max(y.price) THEN regr_r2(y.price, x.price) END AS r_squared
FROM closes AS x
JOIN closes AS y
    ON y.symbol = x.symbol AND y.hour_start = x.hour_start AND y.close_time = x.close_time + INTERVAL 1 SECOND
GROUP BY ALL
HAVING count(*) >= 3 AND min(x.price) < max(x.price)
