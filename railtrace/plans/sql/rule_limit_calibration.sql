SELECT 'HIGH_TEMP' AS rule, 120.0 AS current_limit, count(temp_motor1_1_max) AS checked, count(*) FILTER (high_temp) AS hits, quantile_cont(temp_motor1_1_max, 0.99) AS suggested_limit FROM scored
UNION ALL SELECT 'TEMP_SPIKE', 5.0, count(temp_motor1_1_rate), count(*) FILTER (temp_spike), quantile_cont(abs(temp_motor1_1_rate), 0.99) FROM scored
UNION ALL SELECT 'CURRENT_UNSTABLE', 50.0, count(current_u_std), count(*) FILTER (current_unstable), quantile_cont(current_u_std, 0.99) FROM scored
UNION ALL SELECT 'LOW_BATTERY', 90.0, count(battery_volt_min), count(*) FILTER (low_battery), quantile_cont(battery_volt_min, 0.01) FROM scored
UNION ALL SELECT 'SPEED_JUMP', 20.0, count(speed_change), count(*) FILTER (speed_jump), quantile_cont(speed_change, 0.99) FROM scored
UNION ALL SELECT 'LOW_PRESSURE', 4.0, count(pressure_tr1_min), count(*) FILTER (low_pressure), quantile_cont(pressure_tr1_min, 0.01) FROM scored
