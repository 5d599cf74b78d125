SELECT ws AS start, ws + INTERVAL 5 MINUTE AS "end", machine_type, count(*) AS count
FROM (SELECT to_timestamp(floor(epoch("timestamp") / 300) * 300) AS ws, machine_type FROM machine_readings)
GROUP BY ws, machine_type
