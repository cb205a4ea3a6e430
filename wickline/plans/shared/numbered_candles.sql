-- `candles` with their text key, interval (step), gain in ticks, position and gate.
SELECT
    *,
    row_number() OVER series AS n,
    coalesce(start_time - lag(start_time) OVER series = step AND lag(closed) OVER series, false) AS prev_closed
FROM (
    SELECT
        *,
        CASE WHEN start_time BETWEEN 0 AND 253402300799999
            THEN symbol || strftime(epoch_ms(start_time), ';%Y-%m-%d %H:%M:%S UTC') END AS key,
        CASE WHEN regexp_full_match(kline_level, '[1-9][0-9]{0,2}[smhd]')
            THEN left(kline_level, -1)::BIGINT * CASE right(kline_level, 1)
                WHEN 's' THEN 1000 WHEN 'm' THEN 60000 WHEN 'h' THEN 3600000 ELSE 86400000 END
            ELSE 60000 END AS step,
        @gain_ticks AS ticks
    FROM candles
)
WINDOW series AS (PARTITION BY symbol, kline_level ORDER BY start_time)
