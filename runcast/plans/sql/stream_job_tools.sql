-- uses: batch_work_runs
WITH jobs AS (SELECT job_description, user_name, count(*) AS n_runs FROM batch_work_runs GROUP BY ALL)
SELECT job_description, user_name, n_runs, list_sort(list(DISTINCT split_part(package, '-', 2))) AS tool,
    list_sort(list(DISTINCT split_part(package, '-', 1))) AS vendor
FROM jobs JOIN tool_usage USING (job_description, user_name)
WHERE contains(package, '-')
GROUP BY ALL
