-- uses: edit_changes
SELECT ws AS start, ws + INTERVAL 10 MINUTE AS "end", count(*) AS qty_lines, count(DISTINCT "user") AS qty_users
FROM (SELECT make_timestamp(((floor(epoch(change_timestamp) / 600) * 600) * 1000000)::BIGINT) AS ws, "user"
      FROM edit_changes WHERE change_timestamp IS NOT NULL)
GROUP BY ws
ORDER BY ws DESC
