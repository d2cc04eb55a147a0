-- uses: user_features
WITH local_jobs AS (
    SELECT row_sha2, user_name, city, country, submit_time_gmt, z.timezone,
        timezone(known.name, timezone('UTC', submit_time_gmt)) AS local_time
    FROM user_features
    LEFT JOIN city_zones z USING (city, country)
    LEFT JOIN pg_timezone_names() known ON known.name = z.timezone
)
SELECT *,
    CASE
        WHEN isodow(local_time) > 5 THEN 'Out_of_Office_Hour'
        WHEN hour(local_time) IN (9, 10) THEN 'Early_Morning'
        WHEN hour(local_time) IN (11, 12) THEN 'Late_Morning'
        WHEN hour(local_time) IN (13, 14, 15) THEN 'Early_Afternoon'
        WHEN isodow(local_time) < 5 AND hour(local_time) BETWEEN 16 AND 18 THEN 'Late_Afternoon'
        WHEN isodow(local_time) = 5 AND hour(local_time) BETWEEN 16 AND 21 THEN 'Just_before_weekend'
        ELSE 'Out_of_Office_Hour'
    END AS office_hours
FROM local_jobs
