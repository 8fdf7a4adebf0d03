WITH starts AS (
    SELECT *, (ts - lag(ts) OVER (PARTITION BY locoid ORDER BY ts) = INTERVAL 1 MINUTE) IS NOT TRUE AS begins
    FROM scored
    WHERE is_anomaly = 1
),
numbered AS (SELECT *, count_if(begins) OVER (PARTITION BY locoid ORDER BY ts) AS incident FROM starts)
SELECT locoid, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS minutes, max(anomaly_score) AS peak_score,
    concat_ws(';',
        CASE WHEN bool_or(high_temp) THEN 'HIGH_TEMP' END,
        CASE WHEN bool_or(temp_spike) THEN 'TEMP_SPIKE' END,
        CASE WHEN bool_or(current_unstable) THEN 'CURRENT_UNSTABLE' END,
        CASE WHEN bool_or(low_battery) THEN 'LOW_BATTERY' END,
        CASE WHEN bool_or(speed_jump) THEN 'SPEED_JUMP' END,
        CASE WHEN bool_or(low_pressure) THEN 'LOW_PRESSURE' END,
        CASE WHEN bool_or(mad_temp) THEN 'MAD_TEMP_MOTOR1_1_MEAN' END,
        CASE WHEN bool_or(mad_current) THEN 'MAD_CURRENT_U_MEAN' END,
        CASE WHEN bool_or(mad_pressure) THEN 'MAD_PRESSURE_TR1_MEAN' END) AS labels,
    sum(fault_count)::BIGINT AS fault_count, max(temp_motor1_1_max) AS max_temp
FROM numbered
GROUP BY locoid, incident
