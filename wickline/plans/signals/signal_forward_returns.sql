WITH
    numbered AS @stored_series,
    starts AS (
        SELECT numbered.*, direction, unnest([1, 5, 15, 60]) AS horizon
        FROM numbered
        JOIN @macd_crossovers USING (symbol, kline_level, start_time)
        WHERE numbered.close > 0
    )
SELECT
    s.kline_level, direction, horizon, count(*) AS crossovers, count(t.close) AS measured,
    avg(t.close / s.close - 1) AS mean_return,
    stddev_samp(t.close / s.close - 1) AS stddev_return,
    avg((t.close > s.close)::INTEGER) AS share_rising
FROM starts AS s
LEFT JOIN numbered AS t
    ON t.symbol = s.symbol AND t.kline_level = s.kline_level AND t.start_time = s.start_time + horizon * s.step
GROUP BY ALL
