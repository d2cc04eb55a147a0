-- uses: temporal_split, feature_table, keyword_owners
WITH jobs AS (
    SELECT row_sha2, job_cmd, tool FROM temporal_split JOIN feature_table USING (row_sha2) WHERE split = 'test'
),
used AS (SELECT DISTINCT row_sha2, unnest(regexp_extract_all(job_cmd, '[\p{L}\p{Nl}\p{No}]{2,}')) AS word FROM jobs),
missed AS (
    SELECT row_sha2, replace(unnest(tool), ' ', '') AS tool FROM jobs
    EXCEPT
    SELECT row_sha2, tool FROM used JOIN keyword_owners ON keyword = word
)
SELECT tool, word, count(*) AS n_missed_jobs,
    (row_number() OVER (PARTITION BY tool ORDER BY count(*) DESC, word))::INT AS word_rank
FROM missed JOIN used USING (row_sha2)
GROUP BY tool, word
QUALIFY word_rank <= 10
