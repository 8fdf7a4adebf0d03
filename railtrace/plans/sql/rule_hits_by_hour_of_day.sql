SELECT h.hour::INT AS hour, count(s.ts) AS buckets,
    count(*) FILTER (high_temp) AS high_temp, count(*) FILTER (temp_spike) AS temp_spike, count(*) FILTER (current_unstable) AS current_unstable,
    count(*) FILTER (low_battery) AS low_battery, count(*) FILTER (speed_jump) AS speed_jump, count(*) FILTER (low_pressure) AS low_pressure,
    count(*) FILTER (anomaly_rule = 1) AS rule_buckets
FROM range(24) h(hour) LEFT JOIN scored s ON hour(s.ts) = h.hour
GROUP BY h.hour
