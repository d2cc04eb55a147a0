-- uses: model_input, model_categories, queue_category_codes
-- Each held-out job's contributions, from walking a published node table, which is expected as the view "nodes".
WITH RECURSIVE priors AS (SELECT avg(log_target) AS prior FROM model_input WHERE split = 'train' AND segment = 'batchq'),
inputs AS (
    SELECT row_sha2, feature,
        if(segment = 'batchq', coalesce(code, (FROM priors))::FLOAT::DOUBLE, coalesce(code, 0)) AS input
    FROM model_categories LEFT JOIN queue_category_codes USING (segment, feature, category)
    WHERE split = 'test'
    UNION ALL
    SELECT row_sha2, feature, input
    FROM (UNPIVOT model_input ON mem_req, num_slots, STDEV_runtime, moving_average INTO NAME feature VALUE input)
    WHERE split = 'test'
),
branches AS (
    SELECT segment, tree, above.node, below.node AS child, above.feature, above.digit, above.threshold,
        below.weight * (below.mean_residual - above.mean_residual) AS change
    FROM nodes AS above JOIN nodes AS below USING (segment, tree)
    WHERE below.parent = above.node
),
steps AS (
    SELECT row_sha2, segment, tree, node, NULL::VARCHAR AS feature, 0::DOUBLE AS change
    FROM model_input JOIN nodes USING (segment)
    WHERE split = 'test' AND node = 0
    UNION ALL
    SELECT steps.row_sha2, segment, tree, child, branches.feature, branches.change
    FROM steps
    JOIN branches USING (segment, tree, node)
    JOIN inputs ON inputs.row_sha2 = steps.row_sha2 AND inputs.feature = branches.feature
    WHERE (child % 2 = 0) = if(digit IS NULL, input >= threshold, input::BIGINT >> digit & 1 = 1)
)
SELECT row_sha2, feature, sum(change) AS contribution FROM steps WHERE feature IS NOT NULL GROUP BY row_sha2, feature
