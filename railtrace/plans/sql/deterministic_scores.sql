SELECT locoid, ts, anomaly_rule, anomaly_mad, anomaly_types, anomaly_score, is_anomaly FROM scored
