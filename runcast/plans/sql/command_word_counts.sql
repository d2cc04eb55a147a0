WITH used AS (
    SELECT row_sha2, unnest(regexp_extract_all(job_cmd, '[\p{L}\p{Nl}\p{No}]{2,}')) AS word
    FROM (SELECT DISTINCT row_sha2, job_cmd FROM job_runs)
)
SELECT word, count(*) AS n_occurrences, count(DISTINCT row_sha2) AS n_runs FROM used GROUP BY word
