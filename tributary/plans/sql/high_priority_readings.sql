SELECT sensor, reading, upper(location) AS location, partition, "offset"
FROM (SELECT DISTINCT ON (partition, "offset") * FROM sensor_readings)
WHERE reading > 41
