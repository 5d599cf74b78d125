-- uses: edit_changes
SELECT meta_id, partition, "offset", "timestamp"
FROM (SELECT *, row_number() OVER (PARTITION BY meta_id ORDER BY "timestamp", partition, "offset") AS rn
      FROM edit_changes WHERE meta_id IS NOT NULL)
WHERE rn = 1
