-- uses: temporal_split, tagged_jobs, feature_table
SELECT split, row_sha2, segment, f.user_name, user_group, f.queue_name, tool_extracted, cluster_name,
    coalesce(project_name, 'Not_mentioned') AS project_name,
    array_to_string([coalesce(skill, 'null') FOR skill IN user_skills], '@') AS user_skills,
    ifrs_type, technology, pf_level_6, project_life_cycle, project_mag_code,
    array_to_string(milestone_code_mapping, '@') AS milestone_code_mapping,
    mem_req, num_slots, STDEV_runtime, coalesce(moving_average, -1) AS moving_average,
    f.target_runtime, ln(greatest(f.target_runtime, 0) + 1) AS log_target
FROM temporal_split
JOIN tagged_jobs USING (split, row_sha2)
JOIN feature_table f USING (row_sha2)
