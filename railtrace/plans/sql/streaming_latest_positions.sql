WITH c AS (
    SELECT locoid, devicetime, received_at,
        CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS lat,
        CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS lon,
        CASE WHEN isnan(altitude) THEN NULL ELSE altitude END AS alt
    FROM loco_samples WHERE devicetime IS NOT NULL
),
g AS (
    SELECT locoid, devicetime, received_at,
        CASE WHEN lat = 0 AND lon = 0 THEN NULL ELSE lat END AS latitude,
        CASE WHEN lat = 0 AND lon = 0 THEN NULL ELSE lon END AS longitude,
        CASE WHEN lat = 0 AND lon = 0 THEN NULL ELSE alt END AS altitude
    FROM c
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY locoid ORDER BY devicetime DESC, received_at DESC, latitude DESC, longitude DESC) AS r
    FROM g WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT locoid, devicetime, latitude, longitude, altitude, received_at FROM ranked WHERE r = 1
