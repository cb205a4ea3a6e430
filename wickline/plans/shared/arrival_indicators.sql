-- `arrivals` in the order of their column `arrival`, each one step on from the previous candle's last version.
WITH
    flagged AS MATERIALIZED (
        SELECT
            *,
            @gain_ticks AS own_ticks,
            start_time < max(start_time) OVER (PARTITION BY symbol, kline_level ORDER BY arrival) AS late
        FROM arrivals
    ),
    candles AS (
        SELECT symbol, kline_level, start_time, open, close, closed
        FROM flagged
        WHERE NOT late
        QUALIFY row_number() OVER (PARTITION BY symbol, kline_level, start_time ORDER BY arrival DESC) = 1
    ),
    states AS (
        SELECT
            symbol, kline_level, start_time, false AS late, key, n, prev_closed,
            rise - greatest(ticks, 0) AS old_rise,
            fall - greatest(-ticks, 0) AS old_fall,
            lag(ema12) OVER series AS old_fast,
            lag(ema26) OVER series AS old_slow,
            lag(signal_line) OVER series AS old_signal,
            list(close::DOUBLE) FILTER (n < 26) OVER (series ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING) AS closes,
            list(macd_line) FILTER (n < 35) OVER (series ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS lines
        FROM @ungated_indicators
        WINDOW series AS (PARTITION BY symbol, kline_level ORDER BY n)
    )
SELECT
    flagged.*, key, n, prev_closed,
    CASE WHEN prev_closed AND n = 12 THEN (list_reduce(closes, lambda a, b: a + b) + close::DOUBLE) / 12
        WHEN prev_closed THEN (close::DOUBLE - old_fast) * (2 / 13) + old_fast END AS ema12,
    CASE WHEN prev_closed AND n = 26 THEN (list_reduce(closes, lambda a, b: a + b) + close::DOUBLE) / 26
        WHEN prev_closed THEN (close::DOUBLE - old_slow) * (2 / 27) + old_slow END AS ema26,
    CASE WHEN n >= 27 THEN ema12 - ema26 END AS macd_line,
    CASE WHEN n = 35 THEN (list_reduce(lines, lambda a, b: a + b) + macd_line) / 9
        ELSE (macd_line - old_signal) * (2 / 10) + old_signal END AS signal_line,
    macd_line - signal_line AS macd,
    CASE WHEN prev_closed AND n >= 15
        THEN 100 * (old_rise + greatest(own_ticks, 0)) / nullif(old_rise + old_fall + abs(own_ticks), 0) END AS rsi,
    (prev_closed AND n >= 36) IS TRUE AS is_signal,
    CASE WHEN is_signal THEN if(macd > 1e-12 * abs(ema26), 'up', 'down') END AS side
FROM flagged
LEFT JOIN states USING (symbol, kline_level, start_time, late)
