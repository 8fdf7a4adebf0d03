SELECT floor(avg_lat / 0.125) * 0.125 AS lat, floor(avg_lon / 0.125) * 0.125 AS lon, count(*) AS buckets,
    count(*) FILTER (is_anomaly = 1) AS anomalies, 100.0 * count(*) FILTER (is_anomaly = 1) / count(*) AS anomaly_pct,
    count(DISTINCT locoid) AS locomotives, count(DISTINCT locoid) FILTER (is_anomaly = 1) AS anomalous_locomotives
FROM scored
WHERE avg_lat IS NOT NULL AND avg_lon IS NOT NULL
GROUP BY 1, 2
