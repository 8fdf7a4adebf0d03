SELECT locoid, CAST(ts AS DATE) AS date, count(*)::BIGINT AS total_records,
    (sign(avg(CASE WHEN temp_motor1_1_mean IS NULL THEN 1 ELSE 0 END) * 100) * floor(abs(avg(CASE WHEN temp_motor1_1_mean IS NULL THEN 1 ELSE 0 END) * 100) * 10 + 0.5 + 1e-9) / 10) AS pct_missing_temp,
    (sign(avg(CASE WHEN current_u_mean IS NULL THEN 1 ELSE 0 END) * 100) * floor(abs(avg(CASE WHEN current_u_mean IS NULL THEN 1 ELSE 0 END) * 100) * 10 + 0.5 + 1e-9) / 10) AS pct_missing_current,
    (sign(avg(CASE WHEN pressure_tr1_mean IS NULL THEN 1 ELSE 0 END) * 100) * floor(abs(avg(CASE WHEN pressure_tr1_mean IS NULL THEN 1 ELSE 0 END) * 100) * 10 + 0.5 + 1e-9) / 10) AS pct_missing_pressure,
    (sign(avg(gps_availability) * 100) * floor(abs(avg(gps_availability) * 100) * 10 + 0.5 + 1e-9) / 10) AS avg_gps_availability
FROM features GROUP BY locoid, CAST(ts AS DATE)
