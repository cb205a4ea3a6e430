WITH latest AS (
    SELECT
        *,
        max(n) OVER (PARTITION BY symbol, kline_level) - n AS candles_since,
        max(start_time) OVER (PARTITION BY kline_level) - start_time AS behind_ms
    FROM @stored_indicators
    QUALIFY n = max(n) FILTER (is_signal) OVER (PARTITION BY symbol, kline_level)
)
SELECT
    symbol, kline_level, start_time, close::DOUBLE AS close, rsi, macd, candles_since, behind_ms,
    if(rsi IS NULL, NULL, rank() OVER (PARTITION BY kline_level ORDER BY round(rsi, 6) DESC NULLS LAST)) AS rsi_rank
FROM latest
