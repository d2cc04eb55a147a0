-- uses: dedupe_milestones
SELECT project_id, forecast_date, list_sort(list(milestone_code_mapping)) AS milestone_code_mapping,
    list_sort(list_distinct(list(design_revision_code))) AS design_revision_code
FROM dedupe_milestones
GROUP BY ALL
