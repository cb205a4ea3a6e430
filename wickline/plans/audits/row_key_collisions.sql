WITH
    starts AS (
        SELECT row_key, put_seq, try_cast(cell_value AS BIGINT) AS start
        FROM store_cells
        WHERE family = 'kline_30m' AND qualifier = 'start_time' AND regexp_full_match(cell_value, '[0-9]{1,15}')
    ),
    survivors AS (
        SELECT row_key, count(DISTINCT start) AS candles, arg_max(start, put_seq) AS surviving_start
        FROM starts
        GROUP BY row_key
    ),
    losses AS (
        SELECT survivors.*, arg_max(start, put_seq) AS lost_start, max(put_seq) AS lost_at
        FROM survivors
        JOIN starts USING (row_key)
        WHERE start != surviving_start
        GROUP BY ALL
    ),
    collisions AS (
        SELECT losses.* EXCLUDE (lost_at), min(put_seq) AS overwritten_at
        FROM losses
        JOIN starts USING (row_key)
        WHERE put_seq > lost_at
        GROUP BY ALL
    )
SELECT collisions.*, count(*) FILTER (last_put < overwritten_at) AS stale_indicators
FROM collisions
LEFT JOIN (SELECT row_key, qualifier, max(put_seq) AS last_put FROM store_cells WHERE family = 'indexes' GROUP BY ALL)
    USING (row_key)
GROUP BY ALL
