-- The last valid message of every candle in the feed.
SELECT *
FROM @valid_messages
QUALIFY row_number() OVER (PARTITION BY symbol, kline_level, start_time ORDER BY seq DESC) = 1
