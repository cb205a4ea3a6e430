-- The first closed message of every candle in the feed.
SELECT *
FROM @valid_messages
WHERE closed
QUALIFY row_number() OVER (PARTITION BY symbol, kline_level, start_time ORDER BY seq) = 1
