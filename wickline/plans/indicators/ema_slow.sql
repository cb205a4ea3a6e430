SELECT symbol, kline_level, start_time, n, ema26 FROM @ema_macd
