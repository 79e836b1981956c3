SELECT * FROM (VALUES
    ('30m', INTERVAL 30 MINUTE), ('1h', INTERVAL 1 HOUR), ('6h', INTERVAL 6 HOUR)
) AS windows (window_name, length)
