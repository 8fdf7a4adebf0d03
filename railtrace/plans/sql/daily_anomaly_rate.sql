SELECT date, sum(is_anomaly)::BIGINT AS anomalies, count(*)::BIGINT AS rows,
    100.0 * sum(is_anomaly) / count(*) AS anomaly_rate
FROM scored GROUP BY date
