SELECT symbol, kline_level, start_time, n, macd FROM @ema_macd
