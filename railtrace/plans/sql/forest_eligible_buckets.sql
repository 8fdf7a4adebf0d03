WITH m AS (
    SELECT *, count(*) OVER (PARTITION BY locoid) AS moving FROM features WHERE pct_moving > 0.5
)
SELECT locoid, ts, temp_motor1_1_mean, temp_motor1_1_max, temp_motor1_1_std, current_u_mean,
       current_u_std, pressure_tr1_mean, pressure_tr1_std, energy_consumption, avg_speed, battery_volt_mean
FROM m WHERE moving > 50
