-- uses: canonical_jobs, local_submit_times
SELECT office_hours, queue_name, count(*) AS n_jobs, avg(target_runtime) AS mean_runtime,
    median(target_runtime) AS median_runtime,
    avg(epoch(start_time_gmt - j.submit_time_gmt)) FILTER (start_time_gmt >= j.submit_time_gmt) AS mean_wait
FROM canonical_jobs j JOIN local_submit_times USING (row_sha2)
WHERE target_runtime <= 2419200 AND local_time IS NOT NULL
GROUP BY ALL
