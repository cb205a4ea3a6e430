SELECT symbol, kline_level, start_time, seq, end_time, open, close, high, low, volume, quote_volume FROM @first_closes
