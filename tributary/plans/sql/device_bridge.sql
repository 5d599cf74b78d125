SELECT encode(mqtt_topic) AS key, payload AS value,
       CASE mqtt_topic WHEN 'sensor' THEN 'room_env_measures' ELSE 'engine.vibration' END AS topic,
       received_at AS "timestamp"
FROM device_messages WHERE mqtt_topic IN ('sensor', 'engine_measures')
