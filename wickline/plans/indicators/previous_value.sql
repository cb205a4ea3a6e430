WITH numbered AS @stored_series
SELECT
    c.symbol, c.kline_level, c.start_time,
    p.open AS prev_open, p.close AS prev_close, p.volume AS prev_volume, p.closed IS TRUE AS prev_closed
FROM numbered AS c
LEFT JOIN numbered AS p
    ON p.symbol = c.symbol AND p.kline_level = c.kline_level AND p.n = c.n - 1 AND p.start_time = c.start_time - c.step
