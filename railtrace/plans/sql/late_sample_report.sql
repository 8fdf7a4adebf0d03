SELECT locoid, CAST(devicetime AS DATE) AS date, count(*)::BIGINT AS samples,
    count_if(received_at >= date_trunc('minute', devicetime) + INTERVAL 11 MINUTE)::BIGINT AS late_samples,
    max(epoch_us(received_at) - epoch_us(devicetime)) / 1e6 AS max_delay_s
FROM loco_samples WHERE devicetime IS NOT NULL
GROUP BY locoid, CAST(devicetime AS DATE)
