WITH requests AS (
    SELECT DISTINCT request_id, kline_level, wanted, coalesce(len(wanted), 0) = 0 AS wants_all FROM lookup_requests
)
SELECT
    request_id, symbol, kline_level, start_time,
    if(wants_all OR list_contains(wanted, 'open'), open, NULL) AS open,
    if(wants_all OR list_contains(wanted, 'close'), close, NULL) AS close,
    if(wants_all OR list_contains(wanted, 'high'), high, NULL) AS high,
    if(wants_all OR list_contains(wanted, 'low'), low, NULL) AS low,
    if(wants_all OR list_contains(wanted, 'volume'), volume, NULL) AS volume,
    if(wants_all OR list_contains(wanted, 'quote_volume'), quote_volume, NULL) AS quote_volume,
    if(wants_all OR list_contains(wanted, 'closed'), closed, NULL) AS closed
FROM requests
JOIN @previous_key USING (request_id)
JOIN @stored_candles USING (symbol, kline_level, start_time)
