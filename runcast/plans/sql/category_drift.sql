-- uses: model_categories
WITH counts AS (
    SELECT feature, category, count(*) FILTER (split = 'train') AS train, count(*) FILTER (split = 'test') AS test
    FROM model_categories
    GROUP BY ALL
),
gaps AS (
    SELECT *, abs(train / nullif(sum(train) OVER f, 0) - test / nullif(sum(test) OVER f, 0)) AS gap
    FROM counts
    WINDOW f AS (PARTITION BY feature)
)
SELECT feature, count(*) FILTER (train > 0) AS n_train_values, count(*) FILTER (test > 0) AS n_test_values,
    count(*) FILTER (train = 0) AS n_unseen_values,
    coalesce(sum(test) FILTER (train = 0), 0)::BIGINT AS n_unseen_rows, sum(gap) / 2 AS distance
FROM unnest([
    'user_name', 'user_group', 'queue_name', 'tool_extracted', 'cluster_name', 'project_name', 'user_skills',
    'ifrs_type', 'technology', 'pf_level_6', 'project_life_cycle', 'project_mag_code', 'milestone_code_mapping'
]) f(feature)
LEFT JOIN gaps USING (feature)
GROUP BY feature
