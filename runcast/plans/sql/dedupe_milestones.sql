-- uses: mapped_milestones
SELECT DISTINCT ON (project_id, actual_date, milestone_code_mapping)
    * EXCLUDE (milestone_code, phase_gate_milestone_code)
FROM mapped_milestones
WHERE milestone_code_mapping IS NOT NULL
ORDER BY forecast_date NULLS LAST, design_revision_code NULLS LAST
