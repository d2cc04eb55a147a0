-- uses: alias_map, active_aliases, canonical_jobs, runtime_moving_average, keyword_owners
-- uses: milestone_timeline, published_projects, current_user_profiles
WITH later AS MATERIALIZED (
    SELECT DISTINCT *, string_split(project_name, '.')[1] AS prefix
    FROM job_runs
    WHERE make_date(year, month, day) > DATE '2024-01-04'
        AND contains(job_description, '~')
        AND cluster_name IN ('east', 'west')
        AND queue_name NOT IN ('interq', 'spotq')
        AND NOT starts_with(job_name, 'DCV')
),
placed AS MATERIALIZED (
    SELECT r.*, least(if(length(prefix) = 6, prefix, NULL), (
        SELECT min(a.project_id) FROM alias_map a
        WHERE a.alias = r.prefix AND r.project_name IN (SELECT alias FROM active_aliases)
    )) AS project
    FROM later r
),
tags AS (
    SELECT row_sha2, string_agg(DISTINCT tool, '@' ORDER BY tool) AS tag
    FROM (SELECT row_sha2, unnest(regexp_extract_all(job_cmd, '[\p{L}\p{Nl}\p{No}]{2,}')) AS keyword FROM later)
    JOIN keyword_owners USING (keyword)
    GROUP BY row_sha2
),
last_days AS (
    SELECT DISTINCT ON (project_name, user_name) * FROM runtime_moving_average
    WHERE start_time IS NOT NULL ORDER BY start_time DESC
)
SELECT DISTINCT ON (r.row_sha2) r.row_sha2,
    coalesce(r.user_name, 'Not_mentioned') AS user_name,
    coalesce(r.user_group, 'Not_mentioned') AS user_group,
    r.queue_name, coalesce(tag, 'None') AS tool_extracted, r.cluster_name,
    coalesce(project, 'Not_mentioned') AS project_name,
    coalesce(array_to_string([coalesce(skill, 'null') FOR skill IN u.user_skills], '@'), 'Not_mentioned') AS user_skills,
    coalesce(p.ifrs_type, 'Not_mentioned') AS ifrs_type,
    coalesce(p.technology, 'Not_mentioned') AS technology,
    coalesce(p.pf_level_6, 'Not_mentioned') AS pf_level_6,
    coalesce(p.project_life_cycle, 'Not_mentioned') AS project_life_cycle,
    coalesce(p.project_mag_code, 'Not_mentioned') AS project_mag_code,
    coalesce(array_to_string(t.milestone_code_mapping, '@'), 'Not_mentioned') AS milestone_code_mapping,
    if(r.mem_req IS NULL OR isnan(r.mem_req), 0, r.mem_req) AS mem_req,
    coalesce(r.num_slots, 1) AS num_slots,
    coalesce(j.STDEV_runtime, 0) AS STDEV_runtime,
    coalesce(d.moving_average, -1) AS moving_average,
    r.job_run_time, r.job_exit_status
FROM placed r
LEFT JOIN tags ON tags.row_sha2 = r.row_sha2
LEFT JOIN current_user_profiles u ON u.user_name = r.user_name
LEFT JOIN published_projects p ON p.project_id = project
LEFT JOIN milestone_timeline t ON t.project_id = project AND t.forecast_date <= r.start_time::DATE
LEFT JOIN canonical_jobs j ON j.job_description = r.job_description AND j.user_name IS NOT DISTINCT FROM r.user_name
LEFT JOIN last_days d ON d.project_name = project AND d.user_name = r.user_name
ORDER BY t.forecast_date DESC
