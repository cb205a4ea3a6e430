WITH
    numbered AS @stored_series,
    slots AS (SELECT *, unnest(range(if(prev_closed, 26, 1)))::INTEGER AS slot FROM numbered)
SELECT
    c.symbol, c.kline_level, c.start_time, slot,
    p.start_time AS slot_start_time, p.open, p.close, p.volume, p.ticks / 1e7 AS gain
FROM slots AS c
JOIN numbered AS p ON p.symbol = c.symbol AND p.kline_level = c.kline_level AND p.n = c.n - slot
