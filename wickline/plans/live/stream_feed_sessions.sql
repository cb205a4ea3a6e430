WITH spaced AS (
    SELECT
        *,
        epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY symbol ORDER BY received_at) AS pause
    FROM @valid_messages
    WHERE received_at IS NOT NULL
)
SELECT
    symbol,
    make_timestamp(epoch_us(min(received_at))) AS first_received,
    make_timestamp(epoch_us(max(received_at))) AS last_received,
    count(*) AS messages,
    count(*) FILTER (closed) AS closed_messages
FROM (SELECT *, count(*) FILTER (pause > 90000000) OVER (PARTITION BY symbol ORDER BY received_at) AS spell FROM spaced)
GROUP BY symbol, spell
