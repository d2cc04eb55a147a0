-- uses: temporal_split, feature_table, keyword_owners
WITH jobs AS (
    SELECT row_sha2, job_cmd, tool AS names
    FROM temporal_split JOIN feature_table USING (row_sha2)
    WHERE split = 'test' AND tool IS NOT NULL
),
logged AS (SELECT DISTINCT row_sha2, replace(unnest(names), ' ', '') AS tool FROM jobs),
inferred AS (
    SELECT DISTINCT row_sha2, tool
    FROM (SELECT row_sha2, unnest(regexp_extract_all(job_cmd, '[\p{L}\p{Nl}\p{No}]{2,}')) AS keyword FROM jobs)
    JOIN keyword_owners USING (keyword)
)
SELECT tool, count(l.row_sha2) AS n_logged, count(i.row_sha2) AS n_inferred,
    count(*) FILTER (l.row_sha2 = i.row_sha2) AS n_both,
    n_both / nullif(n_inferred, 0) AS tag_precision, n_both / nullif(n_logged, 0) AS tag_recall
FROM logged l FULL JOIN inferred i USING (row_sha2, tool)
GROUP BY tool
