-- uses: labelled_jobs
SELECT tool, count(*) AS n_jobs FROM (SELECT unnest(tools) AS tool FROM labelled_jobs) GROUP BY tool HAVING n_jobs > 200
