-- uses: keyword_owners
WITH runs AS (SELECT DISTINCT row_sha2, job_description, user_name, job_cmd FROM job_runs),
tags AS (
    SELECT row_sha2, string_agg(DISTINCT tool, '@' ORDER BY tool) AS tag
    FROM (SELECT row_sha2, unnest(regexp_extract_all(job_cmd, '[\p{L}\p{Nl}\p{No}]{2,}')) AS keyword FROM runs)
    JOIN keyword_owners USING (keyword)
    GROUP BY row_sha2
)
SELECT row_sha2, job_description, user_name, coalesce(tag, 'None') AS tool_extracted
FROM runs LEFT JOIN tags USING (row_sha2)
