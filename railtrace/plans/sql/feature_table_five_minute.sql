SELECT * FROM features_5min
