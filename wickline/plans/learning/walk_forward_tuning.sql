WITH
    folded AS (
        SELECT *, (4 * (row_number() OVER (setting ORDER BY n) - 1) // count(*) OVER setting)::INTEGER AS fold
        FROM @scored_settings
        WINDOW setting AS (PARTITION BY symbol, kline_level, fast_period, slow_period, signal_period)
        QUALIFY count(*) OVER setting >= 20
    ),
    folds AS (
        SELECT
            symbol, kline_level, fold, fast_period, slow_period, signal_period,
            count(*) AS scored, sum(if(holds, next_ticks, 0)) AS ticks
        FROM folded
        GROUP BY ALL
    ),
    trials AS (
        SELECT
            * EXCLUDE (ticks),
            (sum(ticks) OVER (PARTITION BY symbol, kline_level, fast_period, slow_period, signal_period ORDER BY fold)
                - ticks) / 1e7 AS train_gain,
            ticks / 1e7 AS test_gain,
            max(ticks) FILTER (fast_period = 12 AND slow_period = 26 AND signal_period = 9)
                OVER (PARTITION BY symbol, kline_level, fold) / 1e7 AS default_gain
        FROM folds
    )
SELECT *
FROM trials
WHERE fold > 0
QUALIFY row_number() OVER (
    PARTITION BY symbol, kline_level, fold ORDER BY train_gain DESC, fast_period, slow_period, signal_period
) = 1
