SELECT symbol, kline_level, start_time, key, close::DOUBLE AS close, rsi, macd FROM @stored_indicators WHERE is_signal
