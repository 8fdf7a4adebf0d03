SELECT locoid,
    (sign(min(temp_motor1_1_mean)) * floor(abs(min(temp_motor1_1_mean)) * 10 + 0.5 + 1e-9) / 10) AS min_temp,
    (sign(quantile_cont(temp_motor1_1_mean, 0.25)) * floor(abs(quantile_cont(temp_motor1_1_mean, 0.25)) * 10 + 0.5 + 1e-9) / 10) AS q25_temp,
    (sign(quantile_cont(temp_motor1_1_mean, 0.5)) * floor(abs(quantile_cont(temp_motor1_1_mean, 0.5)) * 10 + 0.5 + 1e-9) / 10) AS median_temp,
    (sign(quantile_cont(temp_motor1_1_mean, 0.75)) * floor(abs(quantile_cont(temp_motor1_1_mean, 0.75)) * 10 + 0.5 + 1e-9) / 10) AS q75_temp,
    (sign(max(temp_motor1_1_max)) * floor(abs(max(temp_motor1_1_max)) * 10 + 0.5 + 1e-9) / 10) AS max_temp,
    (sign(stddev_samp(temp_motor1_1_mean)) * floor(abs(stddev_samp(temp_motor1_1_mean)) * 10 + 0.5 + 1e-9) / 10) AS std_temp
FROM features WHERE temp_motor1_1_mean IS NOT NULL GROUP BY locoid
