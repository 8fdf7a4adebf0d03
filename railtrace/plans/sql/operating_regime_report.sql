SELECT locoid, count(*)::BIGINT AS total_intervals,
    (sign(avg(CASE WHEN pct_moving > 0.5 THEN 1 ELSE 0 END) * 100) * floor(abs(avg(CASE WHEN pct_moving > 0.5 THEN 1 ELSE 0 END) * 100) * 10 + 0.5 + 1e-9) / 10) AS pct_time_moving,
    (sign(avg(avg_speed)) * floor(abs(avg(avg_speed)) * 10 + 0.5 + 1e-9) / 10) AS avg_speed_overall,
    (sign(avg(CASE WHEN pct_moving > 0.5 THEN avg_speed END)) * floor(abs(avg(CASE WHEN pct_moving > 0.5 THEN avg_speed END)) * 10 + 0.5 + 1e-9) / 10) AS avg_speed_when_moving,
    (sign(sum(energy_consumption)) * floor(abs(sum(energy_consumption)) * 10 + 0.5 + 1e-9) / 10) AS total_energy_kwh,
    (sign(sum(distance_km)) * floor(abs(sum(distance_km)) * 10 + 0.5 + 1e-9) / 10) AS total_distance_km,
    (sign(avg(energy_efficiency)) * floor(abs(avg(energy_efficiency)) * 1000 + 0.5 + 1e-9) / 1000) AS avg_energy_efficiency
FROM features GROUP BY locoid
