-- The feed's valid messages with the indicators that they get on arrival.
WITH arrivals AS (SELECT *, seq AS arrival FROM @valid_messages)
SELECT * FROM @arrival_indicators
