WITH minutes AS (
    SELECT locoid, faultnum AS fault_code, date_trunc('minute', devicetime) AS minute, min(devicetime) AS started_at, max(devicetime) AS ended_at,
        max(CASE WHEN NOT isnan(gpsspeed) THEN gpsspeed END) AS speed, max(CASE WHEN NOT isnan(xtempmotor1_1) THEN xtempmotor1_1 END) AS temp
    FROM loco_samples
    WHERE devicetime IS NOT NULL AND faultnum > 0
    GROUP BY ALL
),
runs AS (
    SELECT *, minute - to_minutes(row_number() OVER (PARTITION BY locoid, fault_code ORDER BY minute)) AS run FROM minutes
)
SELECT locoid, fault_code, min(started_at) AS started_at, max(ended_at) AS ended_at, count(*) AS minutes, max(speed)::DOUBLE AS max_speed, max(temp)::DOUBLE AS max_temp
FROM runs
GROUP BY locoid, fault_code, run
