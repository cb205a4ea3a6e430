SELECT symbol, kline_level, start_time, open, close, volume, ema12, ema26, macd_line, signal_line, macd, rsi
FROM @live_table
WHERE symbol = 'ZELQOR'
