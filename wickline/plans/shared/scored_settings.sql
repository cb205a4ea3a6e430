-- For each MACD setting and scored candle of the archive: whether the setting holds, and the next gain.
WITH
    numbered AS MATERIALIZED (
        SELECT *, lead(ticks) OVER (PARTITION BY symbol, kline_level ORDER BY n) AS next_ticks FROM @stored_series
    ),
    periods AS (
        SELECT *
        FROM (VALUES (8), (12)) AS f (fast_period),
            (VALUES (21), (26), (34)) AS s (slow_period),
            (VALUES (5), (9)) AS g (signal_period)
    )
SELECT
    symbol, kline_level, n, fast_period, slow_period, signal_period, next_ticks,
    fast - slow - signal > 1e-12 * abs(slow) AS holds
FROM numbered
JOIN @macd_walk USING (symbol, kline_level, n)
WHERE n >= 44 AND prev_closed AND next_ticks IS NOT NULL
