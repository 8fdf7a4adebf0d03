-- Rule and MAD layers over the relation `features` (DuckDB); the forest layer is held at 0.
WITH s1 AS (
    SELECT *,
        abs(avg_speed - lag(avg_speed) OVER (PARTITION BY locoid ORDER BY ts)) AS speed_change,
        median(temp_motor1_1_mean) OVER (PARTITION BY locoid) AS med_t,
        median(current_u_mean) OVER (PARTITION BY locoid) AS med_c,
        median(pressure_tr1_mean) OVER (PARTITION BY locoid) AS med_p,
        count(temp_motor1_1_mean) OVER (PARTITION BY locoid) AS n_t,
        count(current_u_mean) OVER (PARTITION BY locoid) AS n_c,
        count(pressure_tr1_mean) OVER (PARTITION BY locoid) AS n_p
    FROM features
),
s2 AS (
    SELECT *,
        median(abs(temp_motor1_1_mean - med_t)) OVER (PARTITION BY locoid) AS mad_t,
        median(abs(current_u_mean - med_c)) OVER (PARTITION BY locoid) AS mad_c,
        median(abs(pressure_tr1_mean - med_p)) OVER (PARTITION BY locoid) AS mad_p
    FROM s1
),
s3 AS (
    SELECT *,
        coalesce(temp_motor1_1_max > 120, false) AS high_temp,
        coalesce(abs(temp_motor1_1_rate) > 5, false) AS temp_spike,
        coalesce(current_u_std > 50, false) AS current_unstable,
        coalesce(battery_volt_min < 90, false) AS low_battery,
        coalesce(speed_change > 20, false) AS speed_jump,
        coalesce(pressure_tr1_min < 4, false) AS low_pressure,
        coalesce(n_t > 10 AND mad_t > 0 AND abs(temp_motor1_1_mean - med_t) / (1.4826 * mad_t) > 3.5, false) AS mad_temp,
        coalesce(n_c > 10 AND mad_c > 0 AND abs(current_u_mean - med_c) / (1.4826 * mad_c) > 3.5, false) AS mad_current,
        coalesce(n_p > 10 AND mad_p > 0 AND abs(pressure_tr1_mean - med_p) / (1.4826 * mad_p) > 3.5, false) AS mad_pressure
    FROM s2
),
s4 AS (
    SELECT *,
        (high_temp OR temp_spike OR current_unstable OR low_battery OR speed_jump OR low_pressure)::INT AS anomaly_rule,
        (mad_temp OR mad_current OR mad_pressure)::INT AS anomaly_mad,
        concat_ws(';',
            CASE WHEN high_temp THEN 'HIGH_TEMP' END,
            CASE WHEN temp_spike THEN 'TEMP_SPIKE' END,
            CASE WHEN current_unstable THEN 'CURRENT_UNSTABLE' END,
            CASE WHEN low_battery THEN 'LOW_BATTERY' END,
            CASE WHEN speed_jump THEN 'SPEED_JUMP' END,
            CASE WHEN low_pressure THEN 'LOW_PRESSURE' END) AS rule_types,
        concat_ws(';',
            CASE WHEN high_temp THEN 'HIGH_TEMP' END,
            CASE WHEN temp_spike THEN 'TEMP_SPIKE' END,
            CASE WHEN current_unstable THEN 'CURRENT_UNSTABLE' END,
            CASE WHEN low_battery THEN 'LOW_BATTERY' END,
            CASE WHEN speed_jump THEN 'SPEED_JUMP' END,
            CASE WHEN low_pressure THEN 'LOW_PRESSURE' END,
            CASE WHEN mad_temp THEN 'MAD_TEMP_MOTOR1_1_MEAN' END,
            CASE WHEN mad_current THEN 'MAD_CURRENT_U_MEAN' END,
            CASE WHEN mad_pressure THEN 'MAD_PRESSURE_TR1_MEAN' END) AS anomaly_types
    FROM s3
)
SELECT *,
    3 * anomaly_rule + 2 * anomaly_mad AS anomaly_score,
    (3 * anomaly_rule + 2 * anomaly_mad >= 2)::INT AS is_anomaly,
    CAST(ts AS DATE) AS date
FROM s4
