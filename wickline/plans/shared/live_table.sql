-- The archive's table after the feed has been streamed into it.
WITH
    final_candles AS (
        SELECT symbol, kline_level, start_time, end_time, open, close, high, low, volume, quote_volume, closed
        FROM (SELECT * REPLACE (NULL AS seq) FROM @stored_candles UNION ALL BY NAME SELECT * FROM @valid_messages)
        QUALIFY row_number() OVER (PARTITION BY symbol, kline_level, start_time ORDER BY seq DESC NULLS LAST) = 1
    ),
    final_indicators AS (
        SELECT symbol, kline_level, start_time, ema12, ema26, macd_line, signal_line, macd, rsi
        FROM (
            SELECT * REPLACE (NULL AS seq) FROM @stored_indicators
            UNION ALL BY NAME
            SELECT * FROM @stream_warm_start WHERE NOT late
        )
        QUALIFY row_number() OVER (PARTITION BY symbol, kline_level, start_time ORDER BY seq DESC NULLS LAST) = 1
    )
SELECT * FROM final_candles LEFT JOIN final_indicators USING (symbol, kline_level, start_time)
