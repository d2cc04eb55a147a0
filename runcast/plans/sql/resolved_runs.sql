-- uses: eligible_runs, alias_map, active_aliases
WITH named AS (
    SELECT project_prefix AS project, * FROM eligible_runs WHERE length(project_prefix) = 6
    UNION
    SELECT a.project_id, r.*
    FROM eligible_runs r LEFT JOIN alias_map a ON a.alias = r.project_prefix
    WHERE EXISTS (FROM active_aliases x WHERE x.alias = r.project_name)
)
SELECT row_sha2, project AS project_name, * EXCLUDE (row_sha2, project, log_date, project_name, project_prefix)
FROM named
