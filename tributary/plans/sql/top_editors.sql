-- uses: edit_changes
SELECT ws AS start, ws + INTERVAL 10 MINUTE AS "end", "user", count(*) AS count
FROM (SELECT make_timestamp(((floor(epoch(change_timestamp) / 600) * 600) * 1000000)::BIGINT) AS ws, "user"
      FROM edit_changes WHERE change_timestamp IS NOT NULL)
WHERE ws = (SELECT max(make_timestamp(((floor(epoch(change_timestamp) / 600) * 600) * 1000000)::BIGINT)) FROM edit_changes)
GROUP BY ws, "user"
ORDER BY count DESC, "user" ASC NULLS LAST
LIMIT 10
