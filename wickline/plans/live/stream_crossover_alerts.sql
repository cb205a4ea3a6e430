WITH
    signals AS MATERIALIZED (SELECT * FROM @live_messages WHERE is_signal),
    preceding_sides AS (
        SELECT symbol, kline_level, n + 1 AS n, arg_max(side, seq) AS last_side FROM signals GROUP BY ALL
    )
SELECT symbol, kline_level, start_time, seq, side AS direction, close, rsi, macd
FROM signals
JOIN preceding_sides USING (symbol, kline_level, n)
WHERE closed AND side != last_side
QUALIFY row_number() OVER (PARTITION BY symbol, kline_level, start_time ORDER BY seq) = 1
