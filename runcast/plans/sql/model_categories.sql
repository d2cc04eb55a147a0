-- uses: model_input
UNPIVOT model_input
ON user_name, user_group, queue_name, tool_extracted, cluster_name, project_name, user_skills, ifrs_type,
    technology, pf_level_6, project_life_cycle, project_mag_code, milestone_code_mapping
INTO NAME feature VALUE category
