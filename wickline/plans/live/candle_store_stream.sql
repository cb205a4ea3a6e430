WITH
    candles AS @feed_candles,
    timely AS (
        SELECT *
        FROM @indicator_stream
        WHERE NOT late
        QUALIFY row_number() OVER (PARTITION BY symbol, kline_level, start_time ORDER BY seq DESC) = 1
    )
SELECT
    symbol, kline_level, start_time, key, c.seq, end_time, open, c.close, high, low, volume, quote_volume, c.closed,
    ema12, ema26, macd_line, signal_line, macd, rsi
FROM @numbered_candles AS c
LEFT JOIN timely USING (symbol, kline_level, start_time)
