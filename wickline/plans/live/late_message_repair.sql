SELECT
    symbol, kline_level, start_time, late_messages,
    live.rsi AS live_rsi, live.macd AS live_macd, repaired.rsi, repaired.macd
FROM @indicator_backfill AS repaired
JOIN @candle_store_stream AS live USING (symbol, kline_level, start_time)
JOIN @revision_audit USING (symbol, kline_level, start_time)
QUALIFY sum(late_messages) OVER (PARTITION BY symbol, kline_level ORDER BY start_time) > 0
