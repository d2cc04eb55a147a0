SELECT p.* EXCLUDE (version_code), m.milestone_code_mapping
FROM project_plan p
LEFT JOIN milestone_map m ON m.milestone_code IN (p.milestone_code, p.phase_gate_milestone_code)
WHERE p.version_code = 'Published' AND coalesce(p.milestone_code, p.phase_gate_milestone_code) IS NOT NULL
