SELECT key, value, topic, partition, "offset", "timestamp"
FROM (SELECT *, row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", partition, "offset") AS rn
      FROM (SELECT DISTINCT ON (partition, "offset") * FROM purchase_records))
WHERE rn = 1
