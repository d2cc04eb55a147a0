-- uses: model_input, model_categories
WITH seen AS (
    SELECT split, row_sha2, feature,
        sum(log_target) FILTER (split = 'train') OVER earlier AS total,
        count(*) FILTER (split = 'train') OVER earlier AS n
    FROM model_categories
    WINDOW earlier AS (
        PARTITION BY feature, category ORDER BY split = 'test', row_sha2
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
coded AS (
    SELECT split, row_sha2, feature,
        (coalesce(total, 0) + (SELECT avg(log_target) FROM model_input WHERE split = 'train')) / (n + 1) AS code
    FROM seen
),
wide AS (
    PIVOT coded ON feature IN (
        user_name, user_group, queue_name, tool_extracted, cluster_name, project_name, user_skills, ifrs_type,
        technology, pf_level_6, project_life_cycle, project_mag_code, milestone_code_mapping
    ) USING first(code)
)
SELECT wide.*, mem_req, num_slots, STDEV_runtime, moving_average, log_target
FROM wide JOIN model_input USING (split, row_sha2)
