WITH msgs AS (
    SELECT mqtt_topic, try(decode(payload)) AS s FROM device_messages
), valid AS (
    SELECT mqtt_topic, s, try_strptime(s ->> '$.timestamp', ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']) AS ts
    FROM msgs WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'
), engine AS (
    SELECT CASE WHEN json_type(s, '$.sensor_id') = 'VARCHAR' THEN s ->> '$.sensor_id' END AS sensor_id,
           CASE WHEN json_type(s, '$.vibration') IN ('UBIGINT', 'BIGINT') THEN try_cast(s ->> '$.vibration' AS INTEGER) END AS vibration,
           ts
    FROM valid WHERE ts IS NOT NULL AND (mqtt_topic = 'engine_measures' OR starts_with(mqtt_topic, 'engine_measures/'))
), room_all AS (
    SELECT ts AS room_ts,
           CASE WHEN json_type(s, '$.temperature') IN ('UBIGINT', 'BIGINT') THEN try_cast(s ->> '$.temperature' AS INTEGER) END AS t,
           CASE WHEN json_type(s, '$.humidity') IN ('UBIGINT', 'BIGINT') THEN try_cast(s ->> '$.humidity' AS INTEGER) END AS h
    FROM valid WHERE ts IS NOT NULL AND (mqtt_topic = 'sensor' OR starts_with(mqtt_topic, 'sensor/'))
), room AS (
    SELECT room_ts, t AS room_temperature, h AS room_humidity
    FROM (SELECT *, row_number() OVER (PARTITION BY room_ts ORDER BY t DESC NULLS LAST, h DESC NULLS LAST) AS rn FROM room_all)
    WHERE rn = 1
)
SELECT e.sensor_id, e.vibration, e.ts, r.room_ts, r.room_temperature, r.room_humidity
FROM engine e ASOF LEFT JOIN room r ON e.ts >= r.room_ts
