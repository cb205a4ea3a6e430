SELECT symbol, kline_level, start_time, n, ema12 FROM @ema_macd
