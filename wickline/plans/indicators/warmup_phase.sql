SELECT
    symbol, kline_level, start_time, n, prev_closed, if(prev_closed, least(n, 26), 1)::INTEGER AS history_depth,
    CASE WHEN n > 1 AND NOT prev_closed THEN 'gated' WHEN n < 12 THEN 'collecting' WHEN n = 12 THEN 'seed_fast'
        WHEN n <= 25 THEN 'fast_only' WHEN n = 26 THEN 'seed_slow' ELSE 'steady' END AS phase
FROM @stored_series
