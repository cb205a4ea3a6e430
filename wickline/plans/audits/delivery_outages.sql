WITH
    tries AS (
        SELECT
            *,
            floor(epoch_us(attempted_at) / 60000000)::BIGINT AS minute,
            delivered IS NOT TRUE AS failed,
            bool_or(delivered) OVER (PARTITION BY signal_key, seq) IS NOT TRUE AS lost
        FROM (SELECT DISTINCT * FROM delivery_attempts)
    ),
    down AS (
        SELECT minute, minute - row_number() OVER (ORDER BY minute) AS run
        FROM tries
        GROUP BY minute
        HAVING 2 * count(*) FILTER (failed) > count(*)
    )
SELECT
    min(minute) * 60000 AS outage_start,
    (max(minute) + 1) * 60000 AS outage_end,
    count(*) AS attempts,
    count(*) FILTER (failed) AS failures,
    count(DISTINCT (signal_key, seq)) FILTER (failed) AS signals_hit,
    count(DISTINCT (signal_key, seq)) FILTER (lost) AS signals_lost
FROM tries
JOIN down USING (minute)
GROUP BY run
