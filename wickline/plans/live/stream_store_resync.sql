-- Each streamed quarter goes on from the candles of all earlier ones. Its digit before the symbol keeps them apart.
WITH
    quarters AS (
        SELECT seq, 1 + 4 * (row_number() OVER (ORDER BY seq) - 1) // count(*) OVER () AS quarter
        FROM (SELECT DISTINCT seq FROM kline_messages)
    ),
    known AS (
        SELECT *
        FROM @valid_messages JOIN quarters USING (seq), (VALUES (1), (3), (4)) AS runs (streamed)
        QUALIFY quarter = streamed
            OR seq = max(seq) FILTER (quarter < streamed) OVER (PARTITION BY streamed, symbol, kline_level, start_time)
    ),
    arrivals AS (
        SELECT * REPLACE (streamed || symbol AS symbol), if(quarter = streamed, [1, seq], [0, start_time]) AS arrival
        FROM known
    )
SELECT
    seq, quarter, symbol[2:] AS symbol, kline_level, start_time, late, n, prev_closed,
    ema12, ema26, macd_line, signal_line, macd, rsi, is_signal
FROM @arrival_indicators
WHERE quarter = streamed
