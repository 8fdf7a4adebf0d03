SELECT date, count(DISTINCT locoid)::BIGINT AS locomotives, count_if(is_anomaly = 1)::BIGINT AS anomaly_count,
    100.0 * count_if(is_anomaly = 1) / count(*) AS anomaly_pct,
    sum(fault_count)::BIGINT AS total_faults, avg(temp_motor1_1_mean) AS avg_temp
FROM scored GROUP BY date
