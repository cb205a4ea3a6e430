-- The archive's candles with their gated indicators, and the side and zone that follow from those.
WITH candles AS @stored_candles
SELECT
    *,
    n >= 36 AND prev_closed AS is_signal,
    CASE WHEN is_signal THEN if(macd > 1e-12 * abs(ema26), 'up', 'down') END AS side,
    CASE WHEN round(rsi, 6) >= 70 THEN 'overbought' WHEN round(rsi, 6) <= 30 THEN 'oversold' END AS zone
FROM @gated_indicators
