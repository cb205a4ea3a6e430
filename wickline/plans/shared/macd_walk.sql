-- For each row of `periods`, the three averages after every candle of `numbered`; sums until they are seeded.
WITH RECURSIVE walk AS (
    SELECT DISTINCT symbol, kline_level, periods.*, 0::BIGINT AS n, 0e0 AS fast, 0e0 AS slow, 0e0 AS signal
    FROM numbered, periods
    UNION ALL
    SELECT * REPLACE (
        CASE WHEN n <= slow_period THEN 0
            WHEN n < slow_period + signal_period THEN signal + (fast - slow)
            WHEN n = slow_period + signal_period THEN (signal + (fast - slow)) / signal_period
            ELSE (fast - slow - signal) * (2 / (signal_period + 1)) + signal END AS signal
    )
    FROM (
        SELECT w.* REPLACE (
            c.n AS n,
            CASE WHEN c.n < fast_period THEN w.fast + close::DOUBLE
                WHEN c.n = fast_period THEN (w.fast + close::DOUBLE) / fast_period
                ELSE (close::DOUBLE - w.fast) * (2 / (fast_period + 1)) + w.fast END AS fast,
            CASE WHEN c.n < slow_period THEN w.slow + close::DOUBLE
                WHEN c.n = slow_period THEN (w.slow + close::DOUBLE) / slow_period
                ELSE (close::DOUBLE - w.slow) * (2 / (slow_period + 1)) + w.slow END AS slow
        )
        FROM walk AS w
        JOIN numbered AS c ON c.symbol = w.symbol AND c.kline_level = w.kline_level AND c.n = w.n + 1
    )
)
SELECT * FROM walk WHERE n > 0
