-- uses: eligible_runs, alias_map
WITH flagged AS (
    SELECT alias, list_sort(list_distinct(list(project_id))) AS project_ids, count(project_id) > 1 AS is_shared,
        length(split_part(alias, '.', 1)) = 6 AS looks_like_id, contains(alias, '.') AS has_dot
    FROM alias_map
    WHERE alias IS NOT NULL
    GROUP BY alias
)
SELECT *, (SELECT count(DISTINCT row_sha2) FROM eligible_runs WHERE project_name = alias) AS n_runs
FROM flagged
WHERE is_shared OR looks_like_id OR has_dot
