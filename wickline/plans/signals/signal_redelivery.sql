WITH missing AS (
    SELECT signal_key, seq, count(DISTINCT attempt_id) AS attempts
    FROM delivery_attempts
    GROUP BY ALL
    HAVING bool_or(delivered) IS NOT TRUE
)
SELECT
    signal_key, seq, attempts,
    CASE WHEN symbol IS NULL THEN 'unknown_write' WHEN macd IS NULL THEN 'no_signal' ELSE 'resent' END AS outcome,
    close, rsi, macd
FROM missing
LEFT JOIN (SELECT DISTINCT seq, symbol, kline_level, start_time FROM candle_archive) USING (seq)
LEFT JOIN @signal_filter USING (symbol, kline_level, start_time)
