WITH long AS (
    SELECT locoid, 'temp_motor1_1_mean' AS feature, temp_motor1_1_mean AS value FROM features
    UNION ALL SELECT locoid, 'current_u_mean', current_u_mean FROM features
    UNION ALL SELECT locoid, 'pressure_tr1_mean', pressure_tr1_mean FROM features
),
med AS (
    SELECT locoid, feature, count(value)::BIGINT AS n, median(value) AS median
    FROM long WHERE value IS NOT NULL GROUP BY ALL
)
SELECT m.locoid, m.feature, m.n, m.median, median(abs(l.value - m.median)) AS mad
FROM med m JOIN long l USING (locoid, feature)
WHERE l.value IS NOT NULL
GROUP BY m.locoid, m.feature, m.n, m.median
