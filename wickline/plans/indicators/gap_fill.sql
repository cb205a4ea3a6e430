WITH spaced AS (
    SELECT *, lead(start_time) OVER (PARTITION BY symbol, kline_level ORDER BY n) - start_time AS distance
    FROM @stored_series
)
SELECT symbol, kline_level, start_time, open, close, volume, closed, false AS filled FROM spaced
UNION ALL
SELECT symbol, kline_level, start_time + unnest(range(step, distance, step)), close, close, 0, true, true
FROM spaced
WHERE distance % step = 0 AND distance // step BETWEEN 2 AND 61
