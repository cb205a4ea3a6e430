WITH gains AS (SELECT symbol, kline_level, start_time, ticks / 1e7 AS gain FROM @stored_series WHERE closed)
SELECT
    own.symbol, kline_level, start_time - (start_time % 86400000 + 86400000) % 86400000 AS day_start,
    count(*) AS pairs,
    CASE WHEN count(DISTINCT lead.gain) > 1 THEN regr_slope(own.gain, lead.gain) END AS beta,
    CASE WHEN count(DISTINCT lead.gain) > 1 AND count(DISTINCT own.gain) > 1
        THEN corr(own.gain, lead.gain) END AS correlation
FROM gains AS own
JOIN gains AS lead USING (kline_level, start_time)
WHERE lead.symbol = 'ZELQOR' AND own.symbol != 'ZELQOR'
GROUP BY 1, 2, 3
HAVING count(*) >= 20
