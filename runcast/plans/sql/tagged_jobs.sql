-- uses: temporal_split, feature_table, keyword_owners
WITH used AS (
    SELECT row_sha2, unnest(regexp_extract_all(job_cmd, '[\p{L}\p{Nl}\p{No}]{2,}')) AS keyword FROM feature_table
),
tags AS (
    SELECT row_sha2, string_agg(DISTINCT tool, '@' ORDER BY tool) AS tag
    FROM used JOIN keyword_owners USING (keyword)
    GROUP BY row_sha2
)
SELECT split, row_sha2, job_description, user_name, coalesce(tag, 'None') AS tool_extracted
FROM temporal_split LEFT JOIN tags USING (row_sha2)
