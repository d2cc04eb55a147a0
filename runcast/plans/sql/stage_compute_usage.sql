-- uses: resolved_runs, milestone_timeline
WITH staged AS (
    SELECT DISTINCT ON (row_sha2, project_name) r.*, milestone_code_mapping AS stages
    FROM resolved_runs r
    LEFT JOIN milestone_timeline ON project_id = project_name AND forecast_date <= start_time
    ORDER BY forecast_date DESC
)
SELECT project_name,
    if(stages IS NULL, 'Not_mentioned', array_to_string(list_sort(list_distinct(stages)), '@')) AS stage,
    count(*) AS n_runs, count(DISTINCT user_name) AS n_users,
    sum(coalesce(job_run_time, 0) * coalesce(num_slots, 1))::BIGINT AS slot_seconds
FROM staged
GROUP BY 1, 2
