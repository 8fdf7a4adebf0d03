WITH readings AS (
    FROM (SELECT locoid, COLUMNS('.*_mean$') FROM features) UNPIVOT (reading FOR sensor IN (COLUMNS('.*_mean$')))
),
levels AS (SELECT sensor, locoid, median(reading) AS level FROM readings GROUP BY ALL HAVING count(*) > 10),
fleet AS (SELECT *, median(level) OVER (PARTITION BY sensor) AS fleet_level FROM levels),
spread AS (SELECT *, median(abs(level - fleet_level)) OVER (PARTITION BY sensor) AS fleet_mad FROM fleet)
SELECT *, (level - fleet_level) / nullif(1.4826 * fleet_mad, 0) AS deviation,
    coalesce(abs((level - fleet_level) / nullif(1.4826 * fleet_mad, 0)) > 3.5, false) AS outlier
FROM spread
