SELECT
    symbol, kline_level, start_time,
    start_time::VARCHAR AS start_text,
    end_time::VARCHAR AS end_text,
    printf('%.7f', ticks / 1e7) AS gain_text,
    rtrim(rtrim(printf('%.8f', ema12), '0'), '.') AS ema12_text,
    rtrim(rtrim(printf('%.8f', ema26), '0'), '.') AS ema26_text,
    rtrim(rtrim(printf('%.8f', macd_line), '0'), '.') AS macd_line_text,
    rtrim(rtrim(printf('%.8f', signal_line), '0'), '.') AS signal_line_text,
    rtrim(rtrim(printf('%.8f', macd), '0'), '.') AS macd_text,
    rtrim(rtrim(printf('%.8f', rsi), '0'), '.') AS rsi_text
FROM @stored_indicators
