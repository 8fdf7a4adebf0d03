SELECT locoid, anomalies, (row_number() OVER (ORDER BY anomalies DESC, locoid))::INT AS rank
FROM (SELECT locoid, sum(is_anomaly)::BIGINT AS anomalies FROM scored GROUP BY locoid)
ORDER BY anomalies DESC, locoid LIMIT 10
