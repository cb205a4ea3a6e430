WITH stored AS @stored_candles, incoming AS @feed_candles
SELECT
    symbol, kline_level, start_time,
    i.end_time, i.open, i.close, i.high, i.low, i.volume, i.quote_volume, i.closed,
    CASE WHEN s.seq IS NULL THEN 'inserted'
        WHEN i.end_time = s.end_time AND i.open = s.open AND i.close = s.close AND i.high = s.high
            AND i.low = s.low AND i.volume = s.volume AND i.quote_volume = s.quote_volume AND i.closed = s.closed
            THEN 'unchanged'
        ELSE 'updated' END AS action
FROM incoming AS i
LEFT JOIN stored AS s USING (symbol, kline_level, start_time)
UNION ALL
SELECT symbol, kline_level, start_time, end_time, open, close, high, low, volume, quote_volume, closed, 'kept'
FROM stored
ANTI JOIN incoming USING (symbol, kline_level, start_time)
