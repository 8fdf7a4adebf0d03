SELECT locoid, date_trunc('hour', devicetime) AS hour, count(*)::BIGINT AS samples,
    count_if(faultnum > 0)::BIGINT AS fault_samples, max(faultnum) AS highest_fault_code
FROM loco_samples
WHERE devicetime IS NOT NULL AND received_at < date_trunc('hour', devicetime) + INTERVAL 70 MINUTE
GROUP BY locoid, date_trunc('hour', devicetime)
