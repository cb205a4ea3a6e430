WITH candles AS @stored_candles
SELECT symbol, kline_level, start_time, n, ema12, ema26, macd_line, signal_line, macd FROM @ungated_indicators
