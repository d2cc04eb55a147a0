-- uses: labelled_jobs
SELECT job_cmd, tools, count(*) AS n_jobs FROM labelled_jobs GROUP BY job_cmd, tools
