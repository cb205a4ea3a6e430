SELECT
    symbol, kline_level, start_time,
    row_number() OVER (PARTITION BY symbol, kline_level ORDER BY start_time DESC)::INTEGER AS recency,
    macd_line
FROM @stored_indicators
WHERE macd_line IS NOT NULL
QUALIFY recency <= 9
