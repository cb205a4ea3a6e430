SELECT symbol, kline_level, start_time, open, close, volume FROM @stored_candles WHERE symbol = 'ZELQOR'
