SELECT locoid, CAST(ts AS DATE) AS date, count(*)::BIGINT AS intervals,
    count_if(pct_moving > 0.5)::BIGINT AS moving_intervals,
    sum(distance_km) AS distance_km, sum(energy_consumption) AS energy_kwh,
    sum(fault_count)::BIGINT AS total_faults, count_if(fault_count > 0)::BIGINT AS fault_intervals,
    max(max_faultnum) AS highest_fault_code
FROM features GROUP BY locoid, CAST(ts AS DATE)
