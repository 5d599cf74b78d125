SELECT *, (t0::DOUBLE + t1 + t2 + t3 + t4 + t5 + t6 + t7 + t8 + t9) / 10.0 AS temperature_mean FROM tank_readings
