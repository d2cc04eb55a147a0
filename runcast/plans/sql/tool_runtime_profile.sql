-- uses: model_input
SELECT tool_extracted, segment, count(*) AS n_jobs, count(DISTINCT user_name) AS n_users,
    avg(target_runtime) AS mean_runtime, quantile_cont(target_runtime, 0.5) AS median_runtime,
    quantile_cont(target_runtime, 0.9) AS p90_runtime
FROM model_input
WHERE split = 'train'
GROUP BY ALL
