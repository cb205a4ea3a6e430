SELECT symbol, kline_level, start_time, key FROM @stored_series
