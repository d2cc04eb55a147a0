-- uses: canonical_jobs, job_tool_sets
SELECT row_sha2, project_name, user_name, job_description, job_cmd, tool, vendor
FROM canonical_jobs LEFT JOIN job_tool_sets USING (job_description, user_name)
