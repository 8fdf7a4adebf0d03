SELECT CAST(devicetime AS DATE) AS date, count(*)::BIGINT AS rows,
    count(DISTINCT locoid)::BIGINT AS locomotives, count(DISTINCT source_file)::BIGINT AS files
FROM loco_samples WHERE devicetime IS NOT NULL
GROUP BY CAST(devicetime AS DATE)
