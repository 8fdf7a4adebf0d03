SELECT 'temp_motor1_1_mean' AS sensor, avg(CASE WHEN temp_motor1_1_mean IS NULL THEN 1.0 ELSE 0.0 END) * 100 AS missing_pct FROM scored
UNION ALL SELECT 'current_u_mean', avg(CASE WHEN current_u_mean IS NULL THEN 1.0 ELSE 0.0 END) * 100 FROM scored
UNION ALL SELECT 'pressure_tr1_mean', avg(CASE WHEN pressure_tr1_mean IS NULL THEN 1.0 ELSE 0.0 END) * 100 FROM scored
UNION ALL SELECT 'battery_volt_mean', avg(CASE WHEN battery_volt_mean IS NULL THEN 1.0 ELSE 0.0 END) * 100 FROM scored
