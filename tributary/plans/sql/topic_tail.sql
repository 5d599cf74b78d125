SELECT key, value, topic, partition, "offset", "timestamp"
FROM (SELECT *, row_number() OVER (PARTITION BY topic, partition ORDER BY "offset" DESC) AS rn
      FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM purchase_records))
WHERE rn <= 10
