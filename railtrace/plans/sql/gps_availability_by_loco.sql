SELECT locoid, avg(gps_availability) * 100 AS gps_availability_pct FROM scored GROUP BY locoid
