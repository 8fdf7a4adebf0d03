WITH starts AS (
    SELECT *, (ts - lag(ts) OVER (PARTITION BY locoid ORDER BY ts) = INTERVAL 1 MINUTE) IS NOT TRUE AS begins,
        avg_lat IS NOT NULL AND avg_lon IS NOT NULL AS located
    FROM features
    WHERE pct_moving > 0.5
),
numbered AS (SELECT *, count_if(begins) OVER (PARTITION BY locoid ORDER BY ts) AS run FROM starts),
runs AS (
    SELECT locoid, min(ts) AS departed_at, max(ts) AS arrived_at, count(*) AS minutes,
        arg_min(avg_lat, ts) FILTER (located) AS from_lat, arg_min(avg_lon, ts) FILTER (located) AS from_lon,
        arg_max(avg_lat, ts) FILTER (located) AS to_lat, arg_max(avg_lon, ts) FILTER (located) AS to_lon,
        sum(distance_km) AS distance_km, sum(energy_consumption) AS energy_kwh, max(max_speed) AS max_speed
    FROM numbered
    GROUP BY locoid, run
)
SELECT *, CASE WHEN distance_km > 0.1 THEN energy_kwh / distance_km END AS energy_efficiency FROM runs
