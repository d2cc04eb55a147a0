-- uses: labelled_jobs, frequent_tools
WITH used AS (
    SELECT tool, unnest(regexp_extract_all(job_cmd, '[\p{L}\p{Nl}\p{No}]{2,}')) AS word
    FROM frequent_tools JOIN labelled_jobs ON translate(tool, tool_list, '') = ''
)
SELECT tool, word, count(*) AS n_occurrences,
    (row_number() OVER (PARTITION BY tool ORDER BY count(*) DESC, word))::INT AS word_rank
FROM used
GROUP BY tool, word
QUALIFY word_rank <= 25
