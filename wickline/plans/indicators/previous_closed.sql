SELECT symbol, kline_level, start_time, prev_closed FROM @previous_value
