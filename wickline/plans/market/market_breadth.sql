SELECT
    *, sum(advancing - declining) OVER (PARTITION BY kline_level ORDER BY start_time)::BIGINT AS advance_line
FROM (
    SELECT
        kline_level, start_time,
        count(*) AS symbols,
        count(*) FILTER (ticks > 0) AS advancing,
        count(*) FILTER (ticks < 0) AS declining,
        count(*) FILTER (side = 'up') AS macd_up,
        count(*) FILTER (zone = 'overbought') AS overbought,
        count(*) FILTER (zone = 'oversold') AS oversold,
        median(rsi) AS median_rsi
    FROM @stored_indicators
    WHERE is_signal
    GROUP BY ALL
)
