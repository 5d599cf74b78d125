SELECT udi, machine_type, torque_nm AS torque,
       torque_nm - avg(torque_nm) OVER (PARTITION BY machine_type) AS demeaned
FROM machine_readings
