SELECT * EXCLUDE (rsi) FROM @rsi
