SELECT project_id, lower(alias) AS alias FROM project_aliases
UNION
SELECT project_id, lower(registered_name) FROM project_registry
WHERE length(project_id) = 6 AND regexp_matches(registered_name, '\S')
