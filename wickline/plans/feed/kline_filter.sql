SELECT seq, topic, reject_reason FROM @checked_records
