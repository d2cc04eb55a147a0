SELECT * FROM user_snapshots WHERE ingestion_time = (SELECT max(ingestion_time) FROM user_snapshots)
