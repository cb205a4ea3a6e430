SELECT
    symbol, kline_level, fast_period, slow_period, signal_period,
    count(*) AS scored, count(*) FILTER (holds) AS held, sum(if(holds, next_ticks, 0)) / 1e7 AS total_gain
FROM @scored_settings
GROUP BY ALL
