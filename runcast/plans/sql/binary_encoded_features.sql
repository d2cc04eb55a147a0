-- uses: model_input, model_categories
WITH numbers AS (
    SELECT feature, category, row_number() OVER (PARTITION BY feature ORDER BY category) AS number
    FROM (SELECT DISTINCT feature, category FROM model_categories WHERE split = 'train')
),
widths AS (SELECT feature, length(bin(max(number)))::INT AS width FROM numbers GROUP BY feature),
coded AS (
    SELECT split, row_sha2, feature, lpad(bin(coalesce(number, 0)), coalesce(width, 1), '0') AS code
    FROM model_categories LEFT JOIN numbers USING (feature, category) LEFT JOIN widths USING (feature)
),
wide AS (
    PIVOT coded ON feature IN (
        user_name, user_group, queue_name, tool_extracted, cluster_name, project_name, user_skills, ifrs_type,
        technology, pf_level_6, project_life_cycle, project_mag_code, milestone_code_mapping
    ) USING first(code)
)
SELECT wide.*, mem_req, num_slots, STDEV_runtime, moving_average, log_target
FROM wide JOIN model_input USING (split, row_sha2)
