SELECT symbol, kline_level, start_time, open, close, ticks / 1e7 AS gain FROM @stored_series
