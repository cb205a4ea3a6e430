SELECT symbol, kline_level, start_time, n, signal_line FROM @ema_macd
