SELECT
    symbol, kline_level, start_time,
    row_number() OVER (PARTITION BY symbol, kline_level ORDER BY start_time DESC)::INTEGER AS recency,
    open, close, volume
FROM @stored_candles
QUALIFY recency <= 25
