SELECT job_description, user_name, split_part(package, '-', 1) AS vendor, split_part(package, '-', 2) AS tool
FROM tool_usage
WHERE year = 2024 AND month = 1 AND contains(job_description, '~') AND contains(package, '-')
