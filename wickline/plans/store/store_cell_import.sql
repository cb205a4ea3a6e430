WITH
    cells AS (
        SELECT
            *,
            if(regexp_full_match(cell_value, '[0-9]{1,15}'), cell_value, NULL)::BIGINT AS time,
            if(regexp_full_match(cell_value, '-?[0-9]{1,10}([.][0-9]{1,8})?'), cell_value, NULL)::DECIMAL(18, 8)
                AS price,
            if(regexp_full_match(cell_value, '-?[0-9]{1,20}([.][0-9]{1,8})?'), cell_value, NULL)::DECIMAL(28, 8)
                AS amount
        FROM store_cells
        WHERE family = 'kline_30m'
    ),
    writes AS (
        SELECT
            row_key,
            split_part(row_key, ';', 1) AS symbol,
            max(nullif(cell_value, '')) FILTER (qualifier = 'kline_level') AS kline_level,
            max(time) FILTER (qualifier = 'start_time') AS start_time,
            put_seq,
            max(time) FILTER (qualifier = 'end_time') AS end_time,
            max(price) FILTER (qualifier = 'open') AS open,
            max(price) FILTER (qualifier = 'close') AS close,
            max(price) FILTER (qualifier = 'high') AS high,
            max(price) FILTER (qualifier = 'low') AS low,
            max(amount) FILTER (qualifier = 'volume') AS volume,
            max(amount) FILTER (qualifier = 'btc_volume') AS quote_volume,
            max(cell_value = 'true') FILTER (qualifier = 'closed' AND cell_value IN ('true', 'false')) AS closed
        FROM cells
        GROUP BY row_key, put_seq
    )
SELECT * EXCLUDE (row_key)
FROM writes
WHERE kline_level NOT NULL AND start_time NOT NULL AND end_time NOT NULL AND open NOT NULL AND close NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, kline_level, start_time ORDER BY put_seq DESC, row_key DESC) = 1
