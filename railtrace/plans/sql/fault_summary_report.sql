SELECT locoid, sum(fault_count)::BIGINT AS total_faults,
    count(CASE WHEN fault_count > 0 THEN 1 END)::BIGINT AS intervals_with_faults,
    max(max_faultnum) AS highest_fault_code
FROM features GROUP BY locoid HAVING sum(fault_count) > 0
