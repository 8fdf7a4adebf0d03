SELECT locoid, avg(sample_count) AS avg_samples_per_min FROM scored GROUP BY locoid
