WITH n AS (
    SELECT locoid, devicetime, source_file, received_at,
        CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS lat,
        CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS lon,
        CASE WHEN isnan(altitude) THEN NULL ELSE altitude END AS alt
    FROM loco_samples
)
SELECT locoid, devicetime, source_file, received_at,
    CASE WHEN lat = 0 AND lon = 0 THEN NULL ELSE lat END AS latitude,
    CASE WHEN lat = 0 AND lon = 0 THEN NULL ELSE lon END AS longitude,
    CASE WHEN lat = 0 AND lon = 0 THEN NULL ELSE alt END AS altitude
FROM n
