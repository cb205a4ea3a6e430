-- The last write of every candle in the archive.
SELECT *
FROM candle_archive
QUALIFY row_number() OVER (PARTITION BY symbol, kline_level, start_time ORDER BY seq DESC) = 1
