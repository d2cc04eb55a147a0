-- uses: canonical_jobs, runtime_moving_average
WITH history AS (
    SELECT j.row_sha2, j.project_name, j.user_name, j.start_time, d.daily_mean
    FROM canonical_jobs j
    LEFT JOIN runtime_moving_average d
        ON d.project_name = j.project_name AND d.user_name = j.user_name AND d.start_time < j.start_time
    QUALIFY row_number() OVER (PARTITION BY j.row_sha2 ORDER BY d.start_time DESC) <= 7
)
SELECT row_sha2, project_name, user_name, start_time, count(daily_mean) AS n_days, avg(daily_mean) AS prior_average
FROM history
GROUP BY ALL
