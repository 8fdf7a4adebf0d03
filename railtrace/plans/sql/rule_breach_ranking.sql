WITH per AS (
    SELECT locoid, count(*)::BIGINT AS buckets, sum(anomaly_rule)::BIGINT AS rule_buckets
    FROM scored GROUP BY locoid
)
SELECT locoid, buckets, rule_buckets, 100.0 * rule_buckets / buckets AS rule_pct,
       (row_number() OVER (ORDER BY rule_buckets DESC, locoid))::INT AS rank
FROM per
