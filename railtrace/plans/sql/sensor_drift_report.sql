WITH readings AS (
    FROM (SELECT locoid, date_trunc('week', ts)::DATE AS week, COLUMNS('.*_mean$') FROM features)
    UNPIVOT INCLUDE NULLS (reading FOR sensor IN (COLUMNS('.*_mean$')))
),
weekly AS (
    SELECT locoid, week, sensor, count(reading) AS buckets, avg(reading) AS level
    FROM readings
    WHERE week BETWEEN (SELECT date_trunc('week', min(received_at)) FROM loco_samples) AND (SELECT max(received_at) FROM loco_samples)
    GROUP BY ALL
)
SELECT *, first_value(level) OVER w AS first_level, level - first_value(level) OVER w AS change
FROM weekly
WINDOW w AS (PARTITION BY locoid, sensor ORDER BY week)
