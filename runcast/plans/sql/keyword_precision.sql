-- uses: labelled_jobs, candidate_keywords
SELECT tool, word, count(*) AS n_jobs, count(*) FILTER (list_contains(tools, tool)) AS n_with_tool,
    n_with_tool / n_jobs AS tool_share, tool_share > 0.85::DOUBLE AS accepted
FROM candidate_keywords JOIN labelled_jobs ON contains(job_cmd, word)
GROUP BY tool, word
