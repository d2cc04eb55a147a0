-- uses: user_features
SELECT row_sha2, project_name, user_name, job_description, city, country,
    time_bucket(INTERVAL 30 MINUTE, submit_time_gmt) AS submit_slot
FROM user_features
WHERE city IS NOT NULL AND submit_slot > TIMESTAMP '2024-01-05' - INTERVAL 7 DAY
