WITH
    indicators AS MATERIALIZED @stored_indicators,
    fine AS (
        SELECT *, unnest(['5m', '30m']) AS coarse_level FROM indicators WHERE kline_level = '1m' AND is_signal
    )
SELECT
    f.symbol, f.start_time, coarse_level, f.rsi, f.macd,
    c.start_time AS coarse_start, c.rsi AS coarse_rsi, c.macd AS coarse_macd
FROM fine AS f
ASOF LEFT JOIN (SELECT * FROM indicators WHERE closed) AS c
    ON c.symbol = f.symbol AND c.kline_level = coarse_level AND f.start_time + f.step >= c.start_time + c.step
