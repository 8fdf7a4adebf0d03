WITH r AS (
    SELECT request_id, start_date, end_date, coalesce(locoids, []) AS ids
    FROM view_requests WHERE page = 'data_quality'
),
sel AS (
    SELECT r.request_id, s.locoid AS hit, s.temp_motor1_1_mean, s.current_u_mean, s.pressure_tr1_mean, s.battery_volt_mean
    FROM r LEFT JOIN scored s
      ON (r.start_date IS NULL OR r.end_date IS NULL OR s.date BETWEEN r.start_date AND r.end_date)
     AND (len(r.ids) = 0 OR list_contains(r.ids, s.locoid))
),
agg AS (
    SELECT request_id, count(hit) AS n,
        count_if(hit IS NOT NULL AND temp_motor1_1_mean IS NULL) AS m1,
        count_if(hit IS NOT NULL AND current_u_mean IS NULL) AS m2,
        count_if(hit IS NOT NULL AND pressure_tr1_mean IS NULL) AS m3,
        count_if(hit IS NOT NULL AND battery_volt_mean IS NULL) AS m4
    FROM sel GROUP BY request_id
)
SELECT request_id, 'temp_motor1_1_mean' AS sensor, 100.0 * m1 / nullif(n, 0) AS missing_pct FROM agg
UNION ALL SELECT request_id, 'current_u_mean', 100.0 * m2 / nullif(n, 0) FROM agg
UNION ALL SELECT request_id, 'pressure_tr1_mean', 100.0 * m3 / nullif(n, 0) FROM agg
UNION ALL SELECT request_id, 'battery_volt_mean', 100.0 * m4 / nullif(n, 0) FROM agg
