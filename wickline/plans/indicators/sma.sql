SELECT
    symbol, kline_level, start_time, n,
    CASE WHEN n >= 12 THEN list_reduce(closes[-12:], lambda a, b: a + b) / 12 END AS sma12,
    CASE WHEN n >= 26 THEN list_reduce(closes, lambda a, b: a + b) / 26 END AS sma26
FROM (
    SELECT *, list(close::DOUBLE) OVER (PARTITION BY symbol, kline_level ORDER BY n ROWS 25 PRECEDING) AS closes
    FROM @stored_series
)
