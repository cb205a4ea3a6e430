SELECT
    symbol, kline_level, start_time, n,
    CASE WHEN n >= 14 THEN rise / 1e7 / 14 END AS avg_gain,
    CASE WHEN n >= 14 THEN fall / 1e7 / 14 END AS avg_loss,
    CASE WHEN n >= 15 AND rise + fall > 0 THEN 100 * rise / (rise + fall) END AS rsi
FROM (
    SELECT *, sum(greatest(ticks, 0)) OVER frame AS rise, sum(greatest(-ticks, 0)) OVER frame AS fall
    FROM @stored_series
    WINDOW frame AS (PARTITION BY symbol, kline_level ORDER BY n ROWS 13 PRECEDING)
)
