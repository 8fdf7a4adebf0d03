WITH r AS (
    SELECT request_id, start_date, end_date, coalesce(locoids, []) AS ids
    FROM view_requests WHERE page = 'overview'
),
per AS (
    SELECT r.request_id, s.locoid, sum(s.is_anomaly)::BIGINT AS anomalies
    FROM r JOIN scored s
      ON (r.start_date IS NULL OR r.end_date IS NULL OR s.date BETWEEN r.start_date AND r.end_date)
     AND (len(r.ids) = 0 OR list_contains(r.ids, s.locoid))
    GROUP BY r.request_id, s.locoid
),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY request_id ORDER BY anomalies DESC, locoid))::INT AS rank FROM per
)
SELECT request_id, locoid, anomalies, rank FROM ranked WHERE rank <= 10
