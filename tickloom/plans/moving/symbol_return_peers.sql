-- uses: ticks
WITH closes AS (
    SELECT symbol, time_bucket(INTERVAL 30 SECOND, event_time) AS bar, last(price ORDER BY event_time, tick_id) AS price
    FROM ticks GROUP BY ALL
), changes AS (
    SELECT a.symbol, a.bar, ln(a.price / b.price) AS change
    FROM closes a JOIN closes b ON a.symbol = b.symbol AND a.bar = b.bar + INTERVAL 30 SECOND
), peers AS (
    SELECT a.symbol, b.symbol AS peer_symbol, count(*) AS shared_bars, corr(a.change, b.change) AS correlation
    FROM changes a JOIN changes b ON a.bar = b.bar AND a.symbol <> b.symbol
    GROUP BY ALL
    HAVING shared_bars >= 10 AND least(max(a.change) - min(a.change), max(b.change) - min(b.change)) > 1e-9
)
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 6) DESC, peer_symbol))::INT AS rank_no,
       peer_symbol, shared_bars, correlation
FROM peers
QUALIFY rank_no <= 5
