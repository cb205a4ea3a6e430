SELECT
    symbol, kline_level, min(start_time) AS first_start, max(start_time) AS last_start, zone, count(*) AS candles,
    if(zone = 'overbought', max(rsi), min(rsi)) AS extreme_rsi, bool_or(n = length) AS ongoing
FROM (
    SELECT
        *,
        max(n) OVER (PARTITION BY symbol, kline_level) AS length,
        n - row_number() OVER (PARTITION BY symbol, kline_level, zone ORDER BY n) AS run
    FROM @stored_indicators
)
WHERE zone IS NOT NULL
GROUP BY symbol, kline_level, zone, run
