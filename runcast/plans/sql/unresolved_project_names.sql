-- uses: eligible_runs, resolved_runs, alias_map
WITH names AS (
    SELECT project_name, project_prefix, count(DISTINCT row_sha2) AS n_runs, count(DISTINCT user_name) AS n_users
    FROM eligible_runs
    WHERE row_sha2 NOT IN (SELECT row_sha2 FROM resolved_runs WHERE project_name IS NOT NULL)
    GROUP BY ALL
)
SELECT project_name, n_runs, n_users, list_sort(list_distinct(list(project_id))) AS suggested_ids
FROM names LEFT JOIN alias_map ON alias IN (trim(lower(project_name), ' '), trim(lower(project_prefix), ' '))
GROUP BY ALL
