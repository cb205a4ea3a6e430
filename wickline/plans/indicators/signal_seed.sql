SELECT symbol, kline_level, start_time, macd_line, signal_line, macd FROM @ema_macd WHERE n = 35
