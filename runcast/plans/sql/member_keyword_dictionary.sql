-- uses: labelled_jobs, frequent_tools
WITH used AS (
    SELECT tool, unnest(regexp_extract_all(job_cmd, '[\p{L}\p{Nl}\p{No}]{2,}')) AS keyword
    FROM frequent_tools JOIN labelled_jobs ON list_contains(tools, tool)
),
candidates AS (
    SELECT tool, keyword FROM used
    GROUP BY tool, keyword
    QUALIFY row_number() OVER (PARTITION BY tool ORDER BY count(*) DESC, keyword) <= 25
),
mined AS (
    SELECT tool, keyword, count(*) FILTER (list_contains(tools, tool)) / count(*) AS tool_share
    FROM candidates JOIN labelled_jobs ON contains(job_cmd, keyword)
    GROUP BY tool, keyword
    HAVING tool_share > 0.85::DOUBLE
)
SELECT * FROM mined FULL JOIN (SELECT tool, tool AS keyword FROM frequent_tools) USING (tool, keyword)
