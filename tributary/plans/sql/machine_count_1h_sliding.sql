SELECT ws AS start, ws + INTERVAL 1 HOUR AS "end", count(*) AS count
FROM (SELECT to_timestamp(floor(epoch("timestamp") / 1800) * 1800 - 1800 * k) AS ws
      FROM (SELECT "timestamp", unnest(range(2)) AS k FROM machine_readings))
GROUP BY ws
ORDER BY ws
