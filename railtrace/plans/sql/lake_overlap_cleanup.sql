WITH arrived AS (SELECT min(received_at)::DATE AS first, max(received_at)::DATE AS last FROM loco_samples),
copies AS (
    SELECT locoid, devicetime, replace(row(*COLUMNS(* EXCLUDE (source_file, received_at)))::VARCHAR, 'nan', 'NULL') AS content FROM loco_samples
),
once AS (SELECT locoid, devicetime, count(*) AS copies FROM copies GROUP BY locoid, devicetime, content)
SELECT locoid, sum(copies)::BIGINT AS received, sum(copies - 1)::BIGINT AS repeats, count(*) FILTER (devicetime IS NULL) AS no_time,
    count(*) FILTER (devicetime::DATE < first OR devicetime::DATE > last) AS wrong_clock, count(*) FILTER (devicetime::DATE BETWEEN first AND last) AS clean
FROM once, arrived
GROUP BY locoid
