SELECT row_sha2, make_date(year, month, day) AS log_date, project_name,
    string_split(project_name, '.')[1] AS project_prefix,
    coalesce(string_split(project_name, '.')[2], '') AS sub_str,
    user_name, user_group, cluster_name, queue_name, job_description, job_name, job_cmd, submit_time_gmt,
    start_time::DATE AS start_time, start_time_gmt, finish_time_gmt, job_run_time, mem_req, job_mem_usage, num_slots
FROM job_runs
WHERE make_date(year, month, day) BETWEEN DATE '2024-01-01' AND DATE '2024-01-04'
    AND contains(job_description, '~')
    AND cluster_name IN ('east', 'west')
    AND queue_name NOT IN ('interq', 'spotq')
    AND NOT starts_with(job_name, 'DCV')
    AND job_exit_status = 'DONE'
