WITH
    turns AS (
        SELECT
            *,
            CASE WHEN count(*) OVER around < 6 THEN NULL
                WHEN close > max(close) OVER around THEN 'bearish'
                WHEN close < min(close) OVER around THEN 'bullish' END AS kind
        FROM @stored_indicators
        WINDOW around AS (
            PARTITION BY symbol, kline_level ORDER BY n ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW
        )
    )
SELECT
    symbol, kline_level, start_time, kind, close, rsi,
    lag(start_time) OVER alike AS earlier_start,
    lag(close) OVER alike AS earlier_close,
    lag(rsi) OVER alike AS earlier_rsi
FROM turns
WHERE kind IS NOT NULL
WINDOW alike AS (PARTITION BY symbol, kline_level, kind ORDER BY n)
QUALIFY kind = 'bearish' AND close > earlier_close AND earlier_rsi - rsi > 1e-6
    OR kind = 'bullish' AND close < earlier_close AND rsi - earlier_rsi > 1e-6
