SELECT
    symbol, c.start_time // 1800000 * 1800000 AS start_time,
    arg_min(open, c.start_time) AS open, arg_max(close, c.start_time) AS close, max(high) AS high, min(low) AS low,
    sum(volume) AS volume, sum(quote_volume) AS quote_volume,
    count(*) AS minutes, count(*) FILTER (c.closed) = 30 AS closed
FROM @feed_candles AS c
WHERE kline_level = '1m' AND c.start_time % 60000 = 0
GROUP BY 1, 2
