WITH RECURSIVE
    signals AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY symbol, kline_level ORDER BY n) AS i
        FROM @stored_indicators
        WHERE is_signal
    ),
    walk AS (
        SELECT DISTINCT
            symbol, kline_level, 0::BIGINT AS i,
            NULL::BIGINT AS entry_start, NULL::DECIMAL(28, 8) AS entry_close, NULL::VARCHAR AS status
        FROM signals
        UNION ALL
        SELECT
            s.symbol, s.kline_level, s.i,
            if(status = 'open', entry_start, start_time),
            if(status = 'open', entry_close, close),
            CASE WHEN status IS DISTINCT FROM 'open' THEN if(zone = 'oversold' AND close > 0, 'open', NULL)
                WHEN close <= 0.99 * entry_close THEN 'stop'
                WHEN zone = 'overbought' THEN 'overbought'
                ELSE 'open' END
        FROM walk AS w
        JOIN signals AS s ON s.symbol = w.symbol AND s.kline_level = w.kline_level AND s.i = w.i + 1
    )
SELECT
    symbol, kline_level, entry_start, entry_close::DECIMAL(18, 8) AS entry_close,
    if(status = 'open', NULL, start_time) AS exit_start,
    if(status = 'open', NULL, close) AS exit_close,
    status AS exit_reason,
    exit_close::DOUBLE / entry_close::DOUBLE - 1 AS trip_return
FROM walk
JOIN signals USING (symbol, kline_level, i)
WHERE status IS NOT NULL
QUALIFY i = max(i) OVER (PARTITION BY symbol, kline_level, entry_start)
