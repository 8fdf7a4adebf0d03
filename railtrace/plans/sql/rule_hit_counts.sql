SELECT 'HIGH_TEMP' AS rule, 1 AS rule_order, count_if(high_temp)::BIGINT AS hits FROM scored
UNION ALL SELECT 'TEMP_SPIKE', 2, count_if(temp_spike)::BIGINT FROM scored
UNION ALL SELECT 'CURRENT_UNSTABLE', 3, count_if(current_unstable)::BIGINT FROM scored
UNION ALL SELECT 'LOW_BATTERY', 4, count_if(low_battery)::BIGINT FROM scored
UNION ALL SELECT 'SPEED_JUMP', 5, count_if(speed_jump)::BIGINT FROM scored
UNION ALL SELECT 'LOW_PRESSURE', 6, count_if(low_pressure)::BIGINT FROM scored
