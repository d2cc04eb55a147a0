SELECT DISTINCT *, make_date(year, month, day) AS log_date
FROM job_runs
WHERE contains(job_description, '~') AND cluster_name IN ('east', 'west') AND queue_name NOT IN ('interq', 'spotq')
    AND NOT starts_with(job_name, 'DCV') AND job_exit_status = 'DONE'
