WITH long AS (
    SELECT locoid, 'temp_motor1_1_mean' AS feature, n_t AS n, mad_t AS mad, mad_temp AS fired FROM scored
    UNION ALL SELECT locoid, 'current_u_mean', n_c, mad_c, mad_current FROM scored
    UNION ALL SELECT locoid, 'pressure_tr1_mean', n_p, mad_p, mad_pressure FROM scored
)
SELECT locoid, feature, max(n)::BIGINT AS n, coalesce(bool_or(n > 10 AND mad > 0), false) AS evaluated,
       count_if(fired)::BIGINT AS hits
FROM long GROUP BY locoid, feature
