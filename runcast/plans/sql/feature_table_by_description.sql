-- uses: feature_table, user_features, tool_features
SELECT
    f.* EXCLUDE (
        submit_time_gmt, job_mem_usage, bl, pl, mag, city, country, directmanagerid, sitecode, identitystatus,
        identitytype, user_skills, job_class, moving_average, tool, vendor
    ),
    u.* EXCLUDE (row_sha2, project_name, user_name, job_description)
        REPLACE (coalesce(u.user_skills, ['Not_mentioned']) AS user_skills),
    t.tool, t.vendor
FROM feature_table f
JOIN user_features u ON u.job_description = f.job_description
JOIN tool_features t ON t.job_description = f.job_description
