-- uses: batch_work_runs
SELECT job_description, user_name, count(*) AS n_runs, avg(job_run_time) AS target_runtime,
    stddev_samp(job_run_time) AS STDEV_runtime,
    first(row_sha2 ORDER BY job_run_time DESC NULLS LAST, row_sha2) AS row_sha2, max(job_run_time) AS job_run_time,
    min(log_date) AS first_log_date, max(log_date) AS last_log_date
FROM batch_work_runs
GROUP BY ALL
