-- uses: alias_map, eligible_runs
SELECT * FROM alias_map a
WHERE length(project_id) = 6 AND EXISTS (
    FROM eligible_runs r WHERE r.project_prefix = a.project_id AND r.log_date <= DATE '2024-01-02'
)
