SELECT locoid, date, count(*)::BIGINT AS rows, sum(is_anomaly)::BIGINT AS anomalies,
    100.0 * sum(is_anomaly) / count(*) AS anomaly_rate,
    sum(anomaly_rule)::BIGINT AS rule_rows, sum(anomaly_mad)::BIGINT AS mad_rows
FROM scored GROUP BY locoid, date
