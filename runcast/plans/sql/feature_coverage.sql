-- uses: project_features, user_features, tool_features, published_projects, current_user_profiles
SELECT start_time, cluster_name, count(*) AS n_jobs, count(milestone_forecast_date) AS n_with_milestone,
    count(*) FILTER (p.project_name IN (SELECT project_id FROM published_projects)) AS n_with_project,
    count(*) FILTER (p.user_name IN (SELECT user_name FROM current_user_profiles)) AS n_with_profile,
    count(moving_average) AS n_with_average, count(tool) AS n_with_tools,
    count(*) FILTER (target_runtime IS NULL) AS n_no_target, count(*) FILTER (target_runtime > 2419200) AS n_too_long
FROM project_features p JOIN user_features USING (row_sha2) JOIN tool_features USING (row_sha2)
GROUP BY start_time, cluster_name
