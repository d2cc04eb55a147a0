-- uses: canonical_jobs
SELECT project_name, user_name, start_time, count(*) AS n_jobs, avg(job_run_time) AS daily_mean,
    avg(avg(job_run_time)) OVER (
        PARTITION BY project_name, user_name ORDER BY start_time NULLS LAST ROWS 6 PRECEDING
    ) AS moving_average
FROM canonical_jobs
GROUP BY project_name, user_name, start_time
