SELECT locoid, count(*)::BIGINT AS total_records, min(ts) AS first_seen, max(ts) AS last_seen,
    (sign(avg(sample_count)) * floor(abs(avg(sample_count)) * 10 + 0.5 + 1e-9) / 10) AS avg_samples_per_min,
    (sign(avg(gps_availability) * 100) * floor(abs(avg(gps_availability) * 100) * 10 + 0.5 + 1e-9) / 10) AS gps_availability_pct
FROM features GROUP BY locoid
