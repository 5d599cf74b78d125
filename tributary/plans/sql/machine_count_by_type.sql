SELECT machine_type AS engine_type, count(*) AS count FROM machine_readings GROUP BY machine_type
