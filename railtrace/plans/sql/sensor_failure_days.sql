WITH moving AS (
    SELECT locoid, devicetime::DATE AS date, COLUMNS('^(xtempmotor|xatmp|xuprim|xiprim|xaibur|xadruck|xprauto|xpressure|xu_battery|xte_be)')
    FROM loco_samples
    WHERE devicetime IS NOT NULL AND gpsspeed > 5 AND NOT isnan(gpsspeed)
),
readings AS (
    FROM moving UNPIVOT INCLUDE NULLS (reading FOR sensor IN (COLUMNS(* EXCLUDE (locoid, date))))
),
days AS (
    SELECT locoid, date, sensor, count(*) AS samples, count(reading) FILTER (NOT isnan(reading)) AS readings,
        min(reading) FILTER (NOT isnan(reading)) AS lowest, max(reading) FILTER (NOT isnan(reading)) AS highest
    FROM readings
    GROUP BY ALL
)
SELECT locoid, date, sensor, samples, readings, CASE WHEN readings = 0 THEN 'dead' ELSE 'frozen' END AS state, lowest::DOUBLE AS value
FROM days
WHERE samples > 10 AND (readings = 0 OR readings > 10 AND lowest = highest)
