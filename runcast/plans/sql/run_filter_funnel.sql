-- uses: resolved_runs
WITH runs AS (SELECT *, make_date(year, month, day) AS log_date, count(*) AS copies FROM job_runs GROUP BY ALL)
SELECT log_date,
    CASE
        WHEN log_date NOT BETWEEN DATE '2024-01-01' AND DATE '2024-01-04' THEN 'date_range'
        WHEN contains(job_description, '~') IS NOT TRUE THEN 'description'
        WHEN (cluster_name IN ('east', 'west')) IS NOT TRUE THEN 'cluster'
        WHEN (queue_name IN ('interq', 'spotq')) IS NOT FALSE THEN 'queue'
        WHEN starts_with(job_name, 'DCV') IS NOT FALSE THEN 'job_name'
        WHEN job_exit_status IS DISTINCT FROM 'DONE' THEN 'status'
        WHEN row_sha2 NOT IN (SELECT row_sha2 FROM resolved_runs) THEN 'project'
        ELSE 'kept'
    END AS outcome,
    sum(copies)::BIGINT AS n_rows, count(*) AS n_runs, sum(coalesce(job_run_time, 0))::BIGINT AS run_seconds
FROM runs
GROUP BY 1, 2
