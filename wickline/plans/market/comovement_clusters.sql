WITH RECURSIVE
    links AS MATERIALIZED (
        SELECT unnest([symbol_a, symbol_b]) AS here, unnest([symbol_b, symbol_a]) AS there FROM @correlated_pairs
    ),
    reach AS (
        SELECT symbol, symbol AS reached FROM candle_archive WHERE kline_level = '1m'
        UNION
        SELECT symbol, there FROM reach JOIN links ON here = reached
    )
SELECT symbol, min(reached) AS cluster, count(*) AS cluster_size, count(here) AS links
FROM reach
LEFT JOIN links ON here = symbol AND there = reached
GROUP BY symbol
