SELECT DISTINCT seq, topic, value, make_timestamp(epoch_us(received_at))::DATE AS received_date
FROM kline_messages
WHERE topic IN (SELECT topic FROM subscriptions WHERE enabled)
