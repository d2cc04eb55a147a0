-- uses: model_input, model_categories
WITH train AS (FROM model_input WHERE split = 'train'),
-- A category explains as much as the correlation of the label with the category's mean label does.
signals AS (
    SELECT feature, category, log_target, avg(log_target) OVER (PARTITION BY feature, category) AS signal
    FROM model_categories WHERE split = 'train'
    UNION ALL
    SELECT feature, if(feature IN ('STDEV_runtime', 'moving_average'), round(number, 6), number)::VARCHAR,
        log_target, number
    FROM (UNPIVOT train ON mem_req, num_slots, STDEV_runtime, moving_average INTO NAME feature VALUE number)
),
features AS (
    SELECT 'categorical' AS kind, unnest([
        'user_name', 'user_group', 'queue_name', 'tool_extracted', 'cluster_name', 'project_name', 'user_skills',
        'ifrs_type', 'technology', 'pf_level_6', 'project_life_cycle', 'project_mag_code', 'milestone_code_mapping'
    ]) AS feature
    UNION ALL
    SELECT 'numeric', unnest(['mem_req', 'num_slots', 'STDEV_runtime', 'moving_average'])
)
SELECT feature, kind, count(DISTINCT category) AS n_values,
    CASE
        WHEN count(DISTINCT log_target) < 2 THEN NULL
        WHEN n_values = 1 THEN 0
        ELSE coalesce(pow(covar_pop(signal, log_target), 2) / nullif(var_pop(signal) * var_pop(log_target), 0), 0)
    END AS explained
FROM features LEFT JOIN signals USING (feature)
GROUP BY feature, kind
