SELECT locoid, (row_number() OVER (ORDER BY locoid))::INT AS position
FROM (SELECT DISTINCT locoid FROM scored) ORDER BY locoid LIMIT 5
