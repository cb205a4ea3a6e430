SELECT
    seq, symbol, kline_level, start_time, close, closed, late, n, prev_closed,
    ema12, ema26, macd_line, signal_line, macd, rsi, is_signal
FROM @live_messages
