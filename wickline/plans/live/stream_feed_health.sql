SELECT
    topic,
    (floor(epoch_us(received_at) / 300000000)::BIGINT - back) * 300000 AS window_start,
    count(*) AS records,
    count(*) FILTER (reject_reason IS NULL) AS valid,
    count(*) FILTER (reject_reason = 'bad_json') AS bad_json,
    count(*) FILTER (reject_reason = 'not_kline') AS not_kline,
    count(*) FILTER (reject_reason = 'bad_field') AS bad_field,
    coalesce(sum(strlen(value)), 0)::BIGINT AS value_bytes
FROM @checked_records, (VALUES (0), (1)) AS slides (back)
WHERE received_at IS NOT NULL
GROUP BY 1, 2
