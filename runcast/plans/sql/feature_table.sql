-- uses: project_features, user_features, tool_features
SELECT
    p.* REPLACE (
        coalesce(STDEV_runtime, 0) AS STDEV_runtime,
        if(mem_req IS NULL OR isnan(mem_req), 0, mem_req) AS mem_req,
        coalesce(num_slots, 1) AS num_slots,
        coalesce(p.user_name, 'Not_mentioned') AS user_name,
        coalesce(user_group, 'Not_mentioned') AS user_group,
        coalesce(queue_name, 'Not_mentioned') AS queue_name,
        coalesce(ifrs_type, 'Not_mentioned') AS ifrs_type,
        coalesce(technology, 'Not_mentioned') AS technology,
        coalesce(pf_level_6, 'Not_mentioned') AS pf_level_6,
        coalesce(project_life_cycle, 'Not_mentioned') AS project_life_cycle,
        coalesce(project_mag_code, 'Not_mentioned') AS project_mag_code,
        coalesce(milestone_code_mapping, ['Not_mentioned']) AS milestone_code_mapping
    ),
    u.* EXCLUDE (row_sha2, project_name, user_name, job_description)
        REPLACE (coalesce(user_skills, ['Not_mentioned']) AS user_skills),
    tool, vendor
FROM project_features p
JOIN user_features u ON u.job_description = p.job_description AND u.user_name IS NOT DISTINCT FROM p.user_name
JOIN tool_features t ON t.job_description = p.job_description AND t.user_name IS NOT DISTINCT FROM p.user_name
WHERE target_runtime <= 2419200
