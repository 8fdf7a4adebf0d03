SELECT locoid, date_trunc('hour', ts) AS hour, ts, avg_lat, avg_lon, avg_speed, temp_motor1_1_mean,
    CASE WHEN is_anomaly = 1 THEN 'red' ELSE 'green' END AS status
FROM scored
WHERE avg_lat IS NOT NULL AND avg_lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY locoid, date_trunc('hour', ts) ORDER BY ts DESC) = 1
