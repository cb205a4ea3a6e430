SELECT
    symbol, kline_level, start_time,
    count(*) AS messages,
    count(*) FILTER (is_resend) AS resends,
    count(*) FILTER (seq > first_close) AS after_close,
    count(*) FILTER (drops) AS volume_drops,
    count(*) FILTER (late) AS late_messages,
    bool_or(closed) AND NOT arg_max(closed, seq) AS reopened
FROM (
    SELECT
        *,
        (end_time, open, close, high, low, volume, quote_volume, closed)
            = lag((end_time, open, close, high, low, volume, quote_volume, closed)) OVER candle AS is_resend,
        min(seq) FILTER (closed) OVER candle AS first_close,
        volume < lag(volume) OVER candle AS drops,
        start_time < max(start_time) OVER (PARTITION BY symbol, kline_level ORDER BY seq) AS late
    FROM @valid_messages
    WINDOW candle AS (PARTITION BY symbol, kline_level, start_time ORDER BY seq)
)
GROUP BY symbol, kline_level, start_time
