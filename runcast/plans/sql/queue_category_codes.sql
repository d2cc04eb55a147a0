-- uses: model_input, model_categories
WITH priors AS (SELECT segment, avg(log_target) AS prior FROM model_input WHERE split = 'train' GROUP BY segment)
SELECT segment, feature, category,
    if(
        segment = 'batchq',
        (sum(log_target) + prior) / (count(*) + 1),
        row_number() OVER (PARTITION BY segment, feature ORDER BY category)
    ) AS code
FROM model_categories JOIN priors USING (segment)
WHERE split = 'train'
GROUP BY segment, feature, category, prior
