-- uses: resolved_runs
SELECT *, count(*) OVER job AS n_runs, avg(job_run_time) OVER job AS target_runtime,
    sqrt(
        (count(job_run_time) OVER job * sum(job_run_time::HUGEINT * job_run_time) OVER job
            - sum(job_run_time) OVER job * sum(job_run_time) OVER job)
        / nullif(count(job_run_time) OVER job * (count(job_run_time) OVER job - 1), 0)
    ) AS STDEV_runtime
FROM resolved_runs
WINDOW job AS (PARTITION BY job_description, user_name)
QUALIFY row_number() OVER (job ORDER BY job_run_time DESC NULLS LAST, row_sha2, project_name NULLS LAST) = 1
