WITH arrived AS (SELECT min(received_at) AS first, max(received_at) AS last FROM loco_samples),
moments AS (
    SELECT locoid, devicetime, max(CASE WHEN NOT isnan(odometerK) THEN odometerK END)::DOUBLE AS km
    FROM loco_samples, arrived
    WHERE devicetime::DATE BETWEEN first::DATE AND last::DATE
    GROUP BY ALL
),
pairs AS (
    SELECT locoid, devicetime AS silent_from, lead(devicetime) OVER w AS silent_until,
        last_value(km IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS km_from,
        first_value(km IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS km_until
    FROM moments
    WINDOW w AS (PARTITION BY locoid ORDER BY devicetime)
)
SELECT locoid, silent_from, silent_until, date_diff('microsecond', silent_from, coalesce(silent_until, last)) / 3.6e9 AS hours,
    CASE WHEN km_until >= km_from THEN km_until - km_from END AS distance_km
FROM pairs, arrived
WHERE coalesce(silent_until, last) - silent_from > INTERVAL 60 MINUTE
