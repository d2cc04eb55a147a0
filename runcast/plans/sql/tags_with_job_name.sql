-- uses: canonical_jobs, temporal_split, labelled_jobs, frequent_tools
WITH texts AS (SELECT row_sha2, concat(job_cmd, '_', job_name) AS text FROM canonical_jobs),
used AS (SELECT row_sha2, unnest(regexp_extract_all(text, '[\p{L}\p{Nl}\p{No}]{2,}')) AS word FROM texts),
matching AS MATERIALIZED (
    SELECT tool, row_sha2 FROM frequent_tools JOIN labelled_jobs ON translate(tool, tool_list, '') = ''
),
candidates AS (
    SELECT tool, word FROM matching JOIN used USING (row_sha2)
    GROUP BY tool, word
    QUALIFY row_number() OVER (PARTITION BY tool ORDER BY count(*) DESC, word) <= 25
),
claims AS (
    SELECT tool, word
    FROM labelled_jobs JOIN texts USING (row_sha2) JOIN candidates ON contains(text, word)
    GROUP BY tool, word
    HAVING 100 * count(*) FILTER (list_contains(tools, tool)) > 85 * count(*)
    UNION
    SELECT tool, tool FROM frequent_tools
),
tags AS (
    SELECT row_sha2, string_agg(DISTINCT tool, '@' ORDER BY tool) AS tag
    FROM used JOIN (SELECT word, max(tool) AS tool FROM claims GROUP BY word) USING (word)
    GROUP BY row_sha2
)
SELECT split, row_sha2, coalesce(tag, 'None') AS tool_extracted FROM temporal_split LEFT JOIN tags USING (row_sha2)
