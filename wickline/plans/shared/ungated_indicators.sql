-- `candles`, numbered, with their six indicators and the summed rises and falls behind the RSI.
WITH
    numbered AS MATERIALIZED @numbered_candles,
    periods AS (SELECT 12 AS fast_period, 26 AS slow_period, 9 AS signal_period)
SELECT
    numbered.*,
    CASE WHEN n >= 12 THEN fast END AS ema12,
    CASE WHEN n >= 26 THEN slow END AS ema26,
    CASE WHEN n >= 27 THEN fast - slow END AS macd_line,
    CASE WHEN n >= 35 THEN signal END AS signal_line,
    CASE WHEN n >= 35 THEN fast - slow - signal END AS macd,
    sum(greatest(ticks, 0)) OVER frame AS rise,
    sum(greatest(-ticks, 0)) OVER frame AS fall,
    CASE WHEN n >= 15 AND rise + fall > 0 THEN 100 * rise / (rise + fall) END AS rsi
FROM numbered
JOIN @macd_walk USING (symbol, kline_level, n)
WINDOW frame AS (PARTITION BY symbol, kline_level ORDER BY n ROWS 13 PRECEDING)
