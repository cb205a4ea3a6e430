WITH gains AS (SELECT symbol, start_time, ticks / 1e7 AS gain FROM @stored_series WHERE closed AND kline_level = '1m')
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared, corr(a.gain, b.gain) AS correlation
FROM gains AS a
JOIN gains AS b ON a.start_time = b.start_time AND a.symbol < b.symbol
GROUP BY 1, 2
HAVING shared >= 30 AND min(a.gain) < max(a.gain) AND min(b.gain) < max(b.gain) AND correlation >= 0.7
