WITH runs AS (
    SELECT DISTINCT *, if(job_exit_status = 'DONE', job_run_time, NULL) AS done_time
    FROM job_runs
    WHERE contains(job_description, '~')
)
SELECT job_description, user_name, count(*) AS n_runs, count(*) FILTER (job_exit_status = 'DONE') AS n_done,
    avg(done_time) AS mean_runtime, stddev_samp(done_time) AS STDEV_runtime, max(done_time) AS max_runtime
FROM runs
GROUP BY ALL
