SELECT *
FROM (
    SELECT
        symbol, kline_level, start_time,
        unnest([
            if(high IS NULL OR low IS NULL OR volume IS NULL OR quote_volume IS NULL OR closed IS NULL,
                'missing_value', NULL),
            if(high < open OR high < close OR high < low OR low > open OR low > close, 'price_range', NULL),
            if(open <= 0 OR close <= 0 OR high <= 0 OR low <= 0, 'non_positive_price', NULL),
            if(volume < 0 OR quote_volume < 0, 'negative_volume', NULL),
            if(start_time % step != 0, 'off_grid', NULL),
            if(end_time != start_time + step - 1, 'wrong_end', NULL),
            if(NOT closed AND n < length, 'left_open', NULL)
        ]) AS problem,
        seq
    FROM (SELECT *, max(n) OVER (PARTITION BY symbol, kline_level) AS length FROM @stored_series)
)
WHERE problem IS NOT NULL
