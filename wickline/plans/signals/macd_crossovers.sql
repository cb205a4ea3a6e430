SELECT
    symbol, kline_level, start_time, side AS direction, close::DOUBLE AS close, rsi, macd,
    n - lag(n) OVER (PARTITION BY symbol, kline_level ORDER BY n) AS candles_since
FROM (
    SELECT * FROM @stored_indicators QUALIFY side != lag(side) OVER (PARTITION BY symbol, kline_level ORDER BY n)
)
