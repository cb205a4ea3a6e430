-- Each valid message once, typed.
SELECT
    seq,
    message ->> '$.s' AS symbol,
    message ->> '$.k.i' AS kline_level,
    try_cast(message ->> '$.k.t' AS BIGINT) AS start_time,
    try_cast(message ->> '$.k.T' AS BIGINT) AS end_time,
    try_cast(message ->> '$.k.o' AS DECIMAL(18, 8)) AS open,
    try_cast(message ->> '$.k.c' AS DECIMAL(18, 8)) AS close,
    try_cast(message ->> '$.k.h' AS DECIMAL(18, 8)) AS high,
    try_cast(message ->> '$.k.l' AS DECIMAL(18, 8)) AS low,
    try_cast(message ->> '$.k.v' AS DECIMAL(28, 8)) AS volume,
    try_cast(message ->> '$.k.q' AS DECIMAL(28, 8)) AS quote_volume,
    try_cast(message ->> '$.k.x' AS BOOLEAN) AS closed,
    topic,
    received_at,
    epoch_ms(date_trunc('hour', make_timestamp(epoch_us(received_at)))) AS hour_start
FROM @checked_records
WHERE reject_reason IS NULL
