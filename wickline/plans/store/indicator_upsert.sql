SELECT
    row_key,
    arg_max(number, put_seq) FILTER (qualifier = 'ema12') AS ema12,
    arg_max(number, put_seq) FILTER (qualifier = 'ema26') AS ema26,
    arg_max(number, put_seq) FILTER (qualifier = 'macd_line') AS macd_line,
    arg_max(number, put_seq) FILTER (qualifier = 'signal_line') AS signal_line,
    arg_max(number, put_seq) FILTER (qualifier = 'macd') AS macd,
    arg_max(number, put_seq) FILTER (qualifier = 'rsi') AS rsi,
    count(DISTINCT put_seq) AS puts,
    max(put_seq) AS last_put_seq
FROM (SELECT *, try_cast(cell_value AS DOUBLE) AS number FROM store_cells)
WHERE family = 'indexes'
    AND qualifier IN ('ema12', 'ema26', 'macd_line', 'signal_line', 'macd', 'rsi')
    AND regexp_full_match(cell_value, '-?[0-9]+([.][0-9]+)?')
GROUP BY row_key
