WITH candles AS @candle_store_merge
SELECT
    symbol, kline_level, start_time, close, n, prev_closed, ema12, ema26, macd_line, signal_line, macd, rsi,
    action != 'inserted' AS was_stored
FROM @gated_indicators
QUALIFY bool_or(action IN ('inserted', 'updated')) OVER (PARTITION BY symbol, kline_level ORDER BY start_time)
