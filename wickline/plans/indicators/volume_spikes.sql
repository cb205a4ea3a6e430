WITH usual AS (
    SELECT symbol, kline_level, start_time, median(volume::DECIMAL(30, 9)) AS middle
    FROM @candle_history
    WHERE slot > 0
    GROUP BY ALL
    HAVING count(*) = 25
)
SELECT
    symbol, kline_level, start_time, volume,
    middle::DOUBLE AS usual_volume, volume::DOUBLE / middle::DOUBLE AS ratio, ticks / 1e7 AS gain
FROM @stored_series
JOIN usual USING (symbol, kline_level, start_time)
WHERE middle > 0 AND volume >= 5 * middle
