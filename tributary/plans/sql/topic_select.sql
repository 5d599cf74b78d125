SELECT DISTINCT ON (topic, partition, "offset") key, value, topic, partition, "offset", "timestamp"
FROM (SELECT * FROM purchase_records UNION ALL SELECT * FROM edit_events)
WHERE regexp_full_match(topic, '.*\.purchases|feed\..*')
