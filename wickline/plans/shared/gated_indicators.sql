-- The same, blank where the previous candle is missing or unclosed.
SELECT * REPLACE (
    if(prev_closed, ema12, NULL) AS ema12,
    if(prev_closed, ema26, NULL) AS ema26,
    if(prev_closed, macd_line, NULL) AS macd_line,
    if(prev_closed, signal_line, NULL) AS signal_line,
    if(prev_closed, macd, NULL) AS macd,
    if(prev_closed, rsi, NULL) AS rsi
)
FROM @ungated_indicators
