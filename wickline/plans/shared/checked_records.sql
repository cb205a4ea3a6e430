-- Each record once, with its parsed message and the reason to reject it, if any.
SELECT
    *,
    CASE
        WHEN json_type(message) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN (message ->> '$.e') IS DISTINCT FROM 'kline' THEN 'not_kline'
        WHEN list_bool_and(
            [(json_type(message, path) = 'VARCHAR' AND (message ->> path) != '') IS TRUE FOR path IN ['$.s', '$.k.i']]
            || [(json_type(message, path) = 'UBIGINT'
                AND try_cast(message ->> path AS HUGEINT) <= 253402300799999) IS TRUE
                FOR path IN ['$.k.t', '$.k.T']]
            || [(json_type(message, path) = 'VARCHAR'
                AND regexp_full_match(message ->> path, '-?[0-9]{1,10}([.][0-9]{1,8})?')) IS TRUE
                FOR path IN ['$.k.o', '$.k.c', '$.k.h', '$.k.l']]
            || [(json_type(message, path) = 'VARCHAR'
                AND regexp_full_match(message ->> path, '-?[0-9]{1,20}([.][0-9]{1,8})?')) IS TRUE
                FOR path IN ['$.k.v', '$.k.q']]
            || [json_type(message, '$.k.x') IS NOT DISTINCT FROM 'BOOLEAN']
        ) THEN NULL
        ELSE 'bad_field'
    END AS reject_reason
FROM (SELECT DISTINCT *, try_cast(value AS JSON) AS message FROM kline_messages)
