SELECT symbol, kline_level, start_time, slot, printf('closed-%02d', slot) AS label, close::DOUBLE AS measure_value
FROM @candle_history
