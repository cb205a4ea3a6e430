WITH
    parts AS (
        SELECT DISTINCT
            request_id,
            coalesce(minutes_back, 1)::BIGINT AS minutes,
            regexp_extract(candle_key, '^([^;]+);([0-9: -]{19}) UTC$', ['symbol', 'time']) AS part
        FROM lookup_requests
    ),
    timed AS (
        SELECT
            *,
            try_cast(part.time AS TIMESTAMP) AS moment,
            CASE WHEN strftime(moment, '%Y-%m-%d %H:%M:%S') = part.time AND year(moment) >= 1970
                THEN epoch_ms(moment) END AS start_time,
            start_time - minutes * 60000 AS earlier
        FROM parts
    )
SELECT
    request_id,
    CASE WHEN start_time IS NOT NULL THEN part.symbol END AS symbol,
    start_time,
    CASE WHEN earlier BETWEEN 0 AND 253402300799999
        THEN part.symbol || strftime(epoch_ms(earlier), ';%Y-%m-%d %H:%M:%S UTC') END AS previous_key
FROM timed
