SELECT ws AS start, ws + INTERVAL 30 MINUTE AS "end", count(*) AS count
FROM (SELECT to_timestamp(floor(epoch("timestamp") / 300) * 300 - 300 * k) AS ws
      FROM (SELECT "timestamp", unnest(range(6)) AS k FROM machine_readings))
GROUP BY ws
ORDER BY ws
