SELECT user_name, list(DISTINCT skills ORDER BY skills NULLS FIRST) AS user_skills,
    list(DISTINCT job_classification ORDER BY job_classification NULLS FIRST) AS job_class
FROM user_allocations
GROUP BY user_name
