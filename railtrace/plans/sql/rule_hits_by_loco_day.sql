SELECT locoid, date, count(*)::BIGINT AS buckets,
    count_if(high_temp)::BIGINT AS high_temp, count_if(temp_spike)::BIGINT AS temp_spike,
    count_if(current_unstable)::BIGINT AS current_unstable, count_if(low_battery)::BIGINT AS low_battery,
    count_if(speed_jump)::BIGINT AS speed_jump, count_if(low_pressure)::BIGINT AS low_pressure,
    sum(anomaly_rule)::BIGINT AS rule_buckets
FROM scored GROUP BY locoid, date
