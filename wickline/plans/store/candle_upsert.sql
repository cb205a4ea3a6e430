SELECT symbol, kline_level, start_time, key, seq, end_time, open, close, high, low, volume, quote_volume, closed, writes
FROM @stored_series
JOIN (SELECT symbol, kline_level, start_time, count(DISTINCT seq) AS writes FROM candle_archive GROUP BY ALL)
    USING (symbol, kline_level, start_time)
