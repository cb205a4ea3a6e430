WITH frames AS (
    SELECT
        *,
        list(close::DOUBLE) OVER frame AS closes,
        list(if(volume > 0, volume::DOUBLE, 0)) OVER frame AS weights,
        list(if(volume > 0, close::DOUBLE * volume::DOUBLE, 0)) OVER frame AS worths,
        sum(units) OVER frame AS total,
        sum(units * units) OVER frame AS squares
    FROM (SELECT *, (close::DECIMAL(28, 8) * 100000000)::HUGEINT AS units FROM @stored_series)
    WINDOW frame AS (PARTITION BY symbol, kline_level ORDER BY n ROWS 25 PRECEDING)
)
SELECT
    symbol, kline_level, start_time,
    list_reduce(closes, lambda a, b: a + b) / 26 AS sma26,
    sqrt(26 * squares - total * total) / 26e8 AS deviation,
    sma26 + 2 * deviation AS upper_band,
    sma26 - 2 * deviation AS lower_band,
    list_reduce(worths, lambda a, b: a + b) / nullif(list_reduce(weights, lambda a, b: a + b), 0) AS weighted_close
FROM frames
WHERE n >= 26
