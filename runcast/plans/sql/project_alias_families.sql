-- uses: alias_map
WITH RECURSIVE reached(project_id, other) AS (
    SELECT project_id, project_id FROM alias_map WHERE project_id IS NOT NULL
    UNION
    SELECT r.project_id, b.project_id
    FROM reached r JOIN alias_map a ON a.project_id = r.other JOIN alias_map b ON b.alias = a.alias
    WHERE b.project_id IS NOT NULL
)
SELECT project_id, min(other) AS family_id, count(*) AS n_projects FROM reached GROUP BY project_id
