SELECT
    symbol, target AS kline_level, c.start_time - (c.start_time % length + length) % length AS start_time,
    arg_min(open, c.start_time) AS open, arg_max(close, c.start_time) AS close, max(high) AS high, min(low) AS low,
    sum(volume) AS volume, sum(quote_volume) AS quote_volume, count(*) AS minutes,
    count(*) FILTER (c.closed) * 60000 = max(length) AS closed
FROM @stored_candles AS c,
    (VALUES ('5m', 300000), ('30m', 1800000), ('1h', 3600000), ('1d', 86400000)) AS targets (target, length)
WHERE c.kline_level = '1m' AND c.start_time % 60000 = 0
GROUP BY 1, 2, 3
