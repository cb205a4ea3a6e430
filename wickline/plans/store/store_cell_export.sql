WITH
    backfilled AS MATERIALIZED @indicator_backfill,
    cells AS (
        SELECT
            symbol, kline_level, start_time, key, 'kline_30m' AS family,
            unnest(['start_time', 'end_time', 'open', 'close', 'high', 'low', 'volume', 'btc_volume',
                'kline_level', 'closed']) AS qualifier,
            unnest([start_time::VARCHAR, end_time::VARCHAR, open::VARCHAR, close::VARCHAR, high::VARCHAR,
                low::VARCHAR, volume::VARCHAR, quote_volume::VARCHAR, kline_level, closed::VARCHAR]) AS cell_value,
            NULL::DOUBLE AS indicator
        FROM backfilled
        UNION ALL
        SELECT
            symbol, kline_level, own.start_time, own.key, 'history',
            printf('%s-%02d', unnest(['open', 'closed', 'volume', 'gain']), slot),
            unnest([past.open::VARCHAR, past.close::VARCHAR, past.volume::VARCHAR, printf('%.7f', past.gain)]),
            NULL
        FROM (SELECT *, n - slot AS past_n FROM (SELECT *, unnest(range(history_depth)) AS slot FROM backfilled)) AS own
        JOIN (SELECT *, n AS past_n FROM backfilled) AS past USING (symbol, kline_level, past_n)
        UNION ALL
        SELECT
            symbol, kline_level, start_time, key, 'indexes',
            unnest(['ema12', 'ema26', 'macd_line', 'signal_line', 'macd', 'rsi']),
            NULL,
            unnest([ema12, ema26, macd_line, signal_line, macd, rsi])
        FROM backfilled
    )
SELECT symbol, kline_level, start_time, family, qualifier, key AS row_key, cell_value, indicator
FROM cells
WHERE cell_value IS NOT NULL OR indicator IS NOT NULL
