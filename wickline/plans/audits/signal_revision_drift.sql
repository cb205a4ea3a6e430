SELECT
    symbol, kline_level, start_time, count(*) AS signals,
    arg_min(macd, seq) AS first_macd, arg_max(macd, seq) AS last_macd, min(rsi) AS min_rsi, max(rsi) AS max_rsi,
    count(*) FILTER (side != last_side) AS side_changes, arg_max(closed, seq) AS last_closed
FROM (
    SELECT *, lag(side) OVER (PARTITION BY symbol, kline_level, start_time ORDER BY seq) AS last_side
    FROM @live_messages
    WHERE is_signal
)
GROUP BY symbol, kline_level, start_time
