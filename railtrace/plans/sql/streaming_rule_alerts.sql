WITH f AS (
    SELECT *, abs(avg_speed - lag(avg_speed) OVER (PARTITION BY locoid ORDER BY ts)) AS speed_change
    FROM features_counted
),
r AS (
    SELECT locoid, ts, concat_ws(';',
        CASE WHEN temp_motor1_1_max > 120 THEN 'HIGH_TEMP' END,
        CASE WHEN abs(temp_motor1_1_rate) > 5 THEN 'TEMP_SPIKE' END,
        CASE WHEN current_u_std > 50 THEN 'CURRENT_UNSTABLE' END,
        CASE WHEN battery_volt_min < 90 THEN 'LOW_BATTERY' END,
        CASE WHEN speed_change > 20 THEN 'SPEED_JUMP' END,
        CASE WHEN pressure_tr1_min < 4 THEN 'LOW_PRESSURE' END) AS rule_types
    FROM f
)
SELECT * FROM r WHERE rule_types <> ''
