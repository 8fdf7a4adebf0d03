WITH q AS (
    SELECT locoid, count(*)::BIGINT AS n,
        quantile_cont(temp_motor1_1_mean, 0.25) AS q1,
        quantile_cont(temp_motor1_1_mean, 0.5) AS median,
        quantile_cont(temp_motor1_1_mean, 0.75) AS q3
    FROM scored WHERE temp_motor1_1_mean IS NOT NULL GROUP BY locoid
),
w AS (
    SELECT q.locoid,
        min(CASE WHEN s.temp_motor1_1_mean >= q.q1 - 1.5 * (q.q3 - q.q1) THEN s.temp_motor1_1_mean END) AS lower_whisker,
        max(CASE WHEN s.temp_motor1_1_mean <= q.q3 + 1.5 * (q.q3 - q.q1) THEN s.temp_motor1_1_mean END) AS upper_whisker
    FROM q JOIN scored s USING (locoid)
    WHERE s.temp_motor1_1_mean IS NOT NULL
    GROUP BY q.locoid
)
SELECT q.locoid, q.n, q.q1, q.median, q.q3, w.lower_whisker, w.upper_whisker,
    (SELECT count(*) FROM scored s WHERE s.locoid = q.locoid AND s.temp_motor1_1_mean IS NOT NULL
        AND (s.temp_motor1_1_mean < w.lower_whisker OR s.temp_motor1_1_mean > w.upper_whisker))::BIGINT AS outliers
FROM q JOIN w USING (locoid)
