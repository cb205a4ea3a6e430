WITH asked AS (
    SELECT DISTINCT request_id, symbol, kline_level, start_time AS asked_time
    FROM lookup_requests
    JOIN @previous_key USING (request_id)
    WHERE start_time IS NOT NULL
)
SELECT request_id, a.symbol, asked_time, start_time, close::DOUBLE AS close, rsi, macd
FROM asked AS a
ASOF LEFT JOIN (SELECT * FROM @stored_indicators WHERE is_signal) AS s
    ON s.symbol = a.symbol AND s.kline_level = a.kline_level AND asked_time >= start_time + step
