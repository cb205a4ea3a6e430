SELECT
    start_time AS hour_start,
    if(ticks > 0, 'gainer', 'loser') AS side,
    row_number() OVER (PARTITION BY start_time, ticks > 0 ORDER BY abs(ticks) DESC, symbol)::INTEGER AS place,
    symbol, ticks / 1e7 AS gain, quote_volume
FROM (SELECT *, @gain_ticks AS ticks FROM @candle_resample)
WHERE kline_level = '1h' AND ticks != 0
QUALIFY place <= 10
