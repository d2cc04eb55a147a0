WITH distinct_rows AS (
    SELECT 'job_runs' AS table_name, to_json(t) AS cells, count(*) AS copies FROM job_runs t GROUP BY t
    UNION ALL SELECT 'project_aliases', to_json(t), count(*) FROM project_aliases t GROUP BY t
    UNION ALL SELECT 'project_registry', to_json(t), count(*) FROM project_registry t GROUP BY t
    UNION ALL SELECT 'project_plan', to_json(t), count(*) FROM project_plan t GROUP BY t
    UNION ALL SELECT 'milestone_map', to_json(t), count(*) FROM milestone_map t GROUP BY t
    UNION ALL SELECT 'projects', to_json(t), count(*) FROM projects t GROUP BY t
    UNION ALL SELECT 'user_allocations', to_json(t), count(*) FROM user_allocations t GROUP BY t
    UNION ALL SELECT 'user_snapshots', to_json(t), count(*) FROM user_snapshots t GROUP BY t
    UNION ALL SELECT 'tool_usage', to_json(t), count(*) FROM tool_usage t GROUP BY t
),
cell_values AS (
    SELECT table_name, column_name, copies, cells ->> column_name AS value
    FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM distinct_rows)
)
SELECT table_name, column_name, coalesce(sum(copies), 0)::BIGINT AS n_rows, count(copies) AS n_distinct_rows,
    coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS n_null,
    coalesce(sum(copies) FILTER (regexp_full_match(value, '[ \t\n\r]*')), 0)::BIGINT AS n_blank,
    count(DISTINCT value) AS n_distinct
FROM information_schema.columns LEFT JOIN cell_values USING (table_name, column_name)
WHERE table_name IN (
    'job_runs', 'project_aliases', 'project_registry', 'project_plan', 'milestone_map', 'projects',
    'user_allocations', 'user_snapshots', 'tool_usage'
)
GROUP BY ALL
