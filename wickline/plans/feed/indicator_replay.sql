SELECT * FROM @indicator_stream
