SELECT symbol, kline_level, start_time, close, n, prev_closed, ema12, ema26, macd_line, signal_line, macd, rsi
FROM @stored_indicators
