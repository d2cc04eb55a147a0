-- uses: feature_table
SELECT start_time_gmt::DATE AS start_date, count(*) AS n_jobs, count(DISTINCT user_name) AS n_users,
    count(tool) AS n_with_tools, avg(target_runtime) AS mean_runtime
FROM feature_table
GROUP BY ALL
