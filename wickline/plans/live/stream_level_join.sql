WITH closes AS MATERIALIZED @first_closes
SELECT
    f.symbol, f.start_time, c.start_time AS coarse_start, f.high, f.low, c.high AS coarse_high, c.low AS coarse_low,
    f.high > c.high OR f.low < c.low AS out_of_range
FROM closes AS f
JOIN closes AS c ON c.symbol = f.symbol AND f.start_time >= c.start_time AND f.start_time < c.start_time + 300000
WHERE f.kline_level = '1m' AND c.kline_level = '5m'
    AND abs(epoch_us(f.received_at) - epoch_us(c.received_at)) <= 600000000
