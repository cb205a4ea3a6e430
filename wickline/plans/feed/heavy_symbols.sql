SELECT hour_start, symbol, sum(count(*)) OVER (PARTITION BY hour_start)::BIGINT AS hour_messages, count(*) AS messages
FROM @valid_messages
WHERE received_at IS NOT NULL
GROUP BY hour_start, symbol
QUALIFY messages * 50 >= hour_messages
