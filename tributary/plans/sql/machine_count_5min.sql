SELECT ws AS start, ws + INTERVAL 5 MINUTE AS "end", count(*) AS count
FROM (SELECT to_timestamp(floor(epoch("timestamp") / 300) * 300) AS ws FROM machine_readings)
GROUP BY ws
