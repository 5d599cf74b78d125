-- Decoded purchase lines: one per record address, JSON objects only, typed members, totals filled.
SELECT partition, "offset", record_time,
       try_strptime(CASE WHEN json_type(s, '$.transaction_time') = 'VARCHAR' THEN s ->> '$.transaction_time' END,
                    '%Y-%m-%d %H:%M:%S.%f') AS transaction_time,
       CASE WHEN json_type(s, '$.transaction_id') IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') THEN s ->> '$.transaction_id' END AS transaction_id,
       CASE WHEN json_type(s, '$.product_id') IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') THEN s ->> '$.product_id' END AS product_id,
       CASE WHEN json_type(s, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (s ->> '$.price')::DOUBLE END AS price,
       CASE WHEN json_type(s, '$.quantity') IN ('UBIGINT', 'BIGINT') THEN try_cast(s ->> '$.quantity' AS INTEGER) END AS quantity,
       CASE WHEN json_type(s, '$.is_member') = 'BOOLEAN' THEN (s ->> '$.is_member')::BOOLEAN END AS is_member,
       CASE WHEN json_type(s, '$.member_discount') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (s ->> '$.member_discount')::DOUBLE END AS member_discount,
       CASE WHEN json_type(s, '$.add_supplements') = 'BOOLEAN' THEN (s ->> '$.add_supplements')::BOOLEAN END AS add_supplements,
       CASE WHEN json_type(s, '$.supplement_price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (s ->> '$.supplement_price')::DOUBLE END AS supplement_price,
       CASE WHEN json_type(s, '$.total_purchase') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN round((s ->> '$.total_purchase')::DECIMAL(38, 10), 2)::DECIMAL(12, 2)
            ELSE round(CASE WHEN json_type(s, '$.quantity') IN ('UBIGINT', 'BIGINT') THEN (s ->> '$.quantity')::DECIMAL(10, 0) END
                       * ((s ->> '$.price')::DECIMAL(20, 6) + (s ->> '$.supplement_price')::DECIMAL(20, 6))
                       * (1 - (s ->> '$.member_discount')::DECIMAL(20, 6)), 2)::DECIMAL(12, 2)
       END AS total_purchase
FROM (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp" AS record_time, try(decode(value)) AS s
    FROM purchase_records
) r
WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'
