WITH candles AS (SELECT * FROM @candle_resample WHERE kline_level IN ('5m', '30m'))
SELECT symbol, kline_level, start_time, close, n, prev_closed, ema12, ema26, macd_line, signal_line, macd, rsi
FROM @gated_indicators
