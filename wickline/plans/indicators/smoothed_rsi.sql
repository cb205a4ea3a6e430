WITH RECURSIVE
    changes AS MATERIALIZED (
        SELECT *, (close - lag(close) OVER (PARTITION BY symbol, kline_level ORDER BY n))::DOUBLE AS change
        FROM @stored_series
    ),
    walk AS (
        SELECT
            symbol, kline_level, max(n) AS n,
            list_reduce(list(greatest(change, 0) ORDER BY n), lambda a, b: a + b) / 14 AS rise,
            list_reduce(list(greatest(-change, 0) ORDER BY n), lambda a, b: a + b) / 14 AS fall
        FROM changes
        WHERE changes.n BETWEEN 2 AND 15
        GROUP BY symbol, kline_level
        HAVING count(*) = 14
        UNION ALL
        SELECT
            c.symbol, c.kline_level, c.n,
            (13 * rise + greatest(change, 0)) / 14,
            (13 * fall + greatest(-change, 0)) / 14
        FROM walk AS w
        JOIN changes AS c ON c.symbol = w.symbol AND c.kline_level = w.kline_level AND c.n = w.n + 1
    )
SELECT symbol, kline_level, start_time, 100 * rise / nullif(rise + fall, 0) AS smoothed_rsi, rsi AS simple_rsi
FROM @rsi
LEFT JOIN walk USING (symbol, kline_level, n)
