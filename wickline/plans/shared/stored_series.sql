-- The archive's candles, numbered.
WITH candles AS @stored_candles
SELECT * FROM @numbered_candles
