SELECT * FROM (VALUES
    ('30s', INTERVAL 30 SECOND), ('1m', INTERVAL 1 MINUTE), ('5m', INTERVAL 5 MINUTE),
    ('15m', INTERVAL 15 MINUTE), ('30m', INTERVAL 30 MINUTE), ('1h', INTERVAL 1 HOUR)
) AS windows (window_name, length)
