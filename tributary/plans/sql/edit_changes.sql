-- Decoded change events (JSON objects, one per record address) with user, meta id and change time.
SELECT partition, "offset", "timestamp",
       CASE WHEN json_type(s, '$.user') IN ('VARCHAR') THEN s ->> '$.user'
            WHEN json_type(s, '$.user') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN s ->> '$.user' END AS "user",
       CASE WHEN json_type(s, '$.meta.id') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN s ->> '$.meta.id' END AS meta_id,
       make_timestamp(((try_cast(s ->> '$.timestamp' AS BIGINT)) * 1000000)::BIGINT) AS change_timestamp
FROM (SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", try(decode(value)) AS s FROM edit_events)
WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'
