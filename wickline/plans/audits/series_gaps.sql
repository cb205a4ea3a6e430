SELECT
    symbol, kline_level,
    lag(start_time) OVER (PARTITION BY symbol, kline_level ORDER BY n) + step AS gap_start,
    start_time AS gap_end,
    (gap_end - gap_start + step - 1) // step AS missing,
    n >= 36 AS signal_lost
FROM @stored_series
QUALIFY gap_start < gap_end
