WITH
    objects AS (
        SELECT seq, message, if(json_type(message, '$.e') = 'VARCHAR', message ->> '$.e', '') AS event_type
        FROM @checked_records
        WHERE reject_reason IS DISTINCT FROM 'bad_json'
    ),
    levels AS (
        SELECT seq, event_type, '' AS parent, message AS object FROM objects
        UNION ALL
        SELECT seq, event_type, 'k', message -> '$.k' FROM objects WHERE json_type(message, '$.k') = 'OBJECT'
    ),
    fields AS (
        SELECT seq, event_type, parent, unnest(json_keys(object)) AS field, unnest(json_type(object, '$.*')) AS kind
        FROM levels
    )
SELECT
    event_type, parent, field,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS messages, min(seq) AS first_seq, max(seq) AS last_seq
FROM fields
GROUP BY ALL
