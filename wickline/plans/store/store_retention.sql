SELECT
    symbol, kline_level,
    count_if(expires) AS expired,
    count_if(NOT expires) AS kept,
    min(start_time) FILTER (NOT expires) AS first_kept,
    arg_max_null(ema12, start_time) FILTER (expires) AS saved_ema12,
    arg_max_null(ema26, start_time) FILTER (expires) AS saved_ema26,
    arg_max_null(signal_line, start_time) FILTER (expires) AS saved_signal_line,
    arg_max_null(if(prev_closed, rsi, NULL), start_time) AS rsi,
    arg_max_null(if(prev_closed, macd, NULL), start_time) AS macd
FROM (
    WITH candles AS @stored_candles
    SELECT
        *,
        start_time < max(start_time) OVER () // 86400000 * 86400000
            AND n <= max(n) OVER (PARTITION BY symbol, kline_level) - 26 AS expires
    FROM @ungated_indicators
)
GROUP BY symbol, kline_level
