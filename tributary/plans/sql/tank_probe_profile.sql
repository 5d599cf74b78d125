SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (UNPIVOT (SELECT * EXCLUDE (row_index, id, date_time, t_bottom_test_tank_hp_cir) FROM tank_readings)
      ON COLUMNS(*) INTO NAME column_name VALUE v)
GROUP BY column_name
