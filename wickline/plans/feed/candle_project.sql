SELECT * EXCLUDE (topic, received_at, hour_start) FROM @valid_messages
