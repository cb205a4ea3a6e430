WITH candles AS @feed_candles
SELECT
    symbol, kline_level, start_time, key, seq, end_time, open, close, high, low, volume, quote_volume, closed,
    ticks / 1e7 AS gain, n, prev_closed, if(prev_closed, least(n, 26), 1)::INTEGER AS history_depth,
    ema12, ema26, macd_line, signal_line, macd, rsi
FROM @gated_indicators
