SELECT count(*)::BIGINT AS total_rows, count(DISTINCT locoid)::BIGINT AS unique_locos,
       min(ts) AS start_time, max(ts) AS end_time
FROM features
