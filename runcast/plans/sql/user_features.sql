-- uses: canonical_jobs, current_user_profiles, runtime_moving_average
SELECT row_sha2, project_name, user_name, job_description, submit_time_gmt, job_mem_usage,
    p.* EXCLUDE (user_name), moving_average
FROM canonical_jobs
LEFT JOIN current_user_profiles p USING (user_name)
LEFT JOIN runtime_moving_average USING (project_name, user_name, start_time)
