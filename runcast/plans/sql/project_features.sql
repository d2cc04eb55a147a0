-- uses: canonical_jobs, milestone_timeline, published_projects
SELECT DISTINCT ON (row_sha2)
    row_sha2, project_name, sub_str, user_name, user_group, cluster_name, job_description, start_time_gmt,
    finish_time_gmt, start_time, queue_name, mem_req, num_slots, job_cmd, job_run_time, target_runtime, STDEV_runtime,
    t.forecast_date AS milestone_forecast_date, t.milestone_code_mapping, t.design_revision_code,
    p.* EXCLUDE (project_id)
FROM canonical_jobs j
LEFT JOIN milestone_timeline t ON t.project_id = j.project_name AND t.forecast_date <= j.start_time
LEFT JOIN published_projects p ON p.project_id = j.project_name
ORDER BY t.forecast_date DESC
