SELECT * REPLACE (if(status = 'mismatch', differing, NULL) AS differing)
FROM (
    SELECT
        symbol, kline_level, start_time, coalesce(minutes, 0) AS minutes,
        CASE WHEN r.minutes IS NULL THEN 'no_minutes' WHEN NOT r.closed THEN 'incomplete'
            WHEN [s.open, s.close, s.high, s.low, s.volume, s.quote_volume]
                IS DISTINCT FROM [r.open, r.close, r.high, r.low, r.volume, r.quote_volume] THEN 'mismatch'
            ELSE 'match' END AS status,
        concat_ws(
            ',',
            if(s.open IS DISTINCT FROM r.open, 'open', NULL),
            if(s.close IS DISTINCT FROM r.close, 'close', NULL),
            if(s.high IS DISTINCT FROM r.high, 'high', NULL),
            if(s.low IS DISTINCT FROM r.low, 'low', NULL),
            if(s.volume IS DISTINCT FROM r.volume, 'volume', NULL),
            if(s.quote_volume IS DISTINCT FROM r.quote_volume, 'quote_volume', NULL)
        ) AS differing
    FROM @stored_candles AS s
    LEFT JOIN @candle_resample AS r USING (symbol, kline_level, start_time)
    WHERE s.closed AND kline_level IN ('5m', '30m', '1h')
)
