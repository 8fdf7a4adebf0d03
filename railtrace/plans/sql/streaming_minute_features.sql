SELECT * FROM features_counted
