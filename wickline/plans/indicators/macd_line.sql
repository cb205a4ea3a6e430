SELECT symbol, kline_level, start_time, n, macd_line FROM @ema_macd
