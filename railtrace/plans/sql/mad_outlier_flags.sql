WITH long AS (
    SELECT locoid, ts, 'temp_motor1_1_mean' AS feature, temp_motor1_1_mean AS value, med_t AS median, mad_t AS mad, n_t AS n FROM scored
    UNION ALL SELECT locoid, ts, 'current_u_mean', current_u_mean, med_c, mad_c, n_c FROM scored
    UNION ALL SELECT locoid, ts, 'pressure_tr1_mean', pressure_tr1_mean, med_p, mad_p, n_p FROM scored
)
SELECT locoid, ts, feature, value, median, mad, abs(value - median) / (1.4826 * mad) AS robust_z,
       'MAD_' || upper(feature) AS label
FROM long
WHERE n > 10 AND mad > 0 AND value IS NOT NULL AND abs(value - median) / (1.4826 * mad) > 3.5
