-- uses: canonical_jobs
SELECT DISTINCT ON (row_sha2)
    row_sha2, j.user_name, submit_time_gmt, ingestion_time, s.* EXCLUDE (user_name, ingestion_time)
FROM canonical_jobs j
LEFT JOIN user_snapshots s ON s.user_name = j.user_name AND s.ingestion_time <= j.submit_time_gmt
ORDER BY ingestion_time DESC
