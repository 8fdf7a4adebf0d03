WITH r AS (
    SELECT request_id, start_date, end_date, coalesce(locoids, []) AS ids
    FROM view_requests WHERE page = 'overview'
),
sel AS (
    SELECT r.request_id, s.* FROM r JOIN scored s
      ON (r.start_date IS NULL OR r.end_date IS NULL OR s.date BETWEEN r.start_date AND r.end_date)
     AND (len(r.ids) = 0 OR list_contains(r.ids, s.locoid))
)
SELECT request_id, date, sum(is_anomaly)::BIGINT AS anomalies, count(*)::BIGINT AS rows,
    100.0 * sum(is_anomaly) / count(*) AS anomaly_rate
FROM sel GROUP BY request_id, date
