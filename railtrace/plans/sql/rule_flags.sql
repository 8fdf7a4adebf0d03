SELECT locoid, ts, speed_change, high_temp, temp_spike, current_unstable, low_battery,
       speed_jump, low_pressure, anomaly_rule, rule_types
FROM scored
