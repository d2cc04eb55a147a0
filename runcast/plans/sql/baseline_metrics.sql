-- uses: model_input
WITH pooled AS (SELECT * FROM model_input UNION ALL SELECT * REPLACE ('all' AS segment) FROM model_input),
means AS (
    SELECT segment, avg(target_runtime) AS train_mean, exp(avg(log_target)) AS log_mean
    FROM pooled WHERE split = 'train' GROUP BY segment
),
wanted AS (
    SELECT unnest(['train_mean', 'log_mean', 'moving_average']) AS predictor, segment
    FROM unnest(['shortq', 'mediumq', 'batchq', 'all']) s(segment)
),
errors AS (
    SELECT predictor, segment, target_runtime,
        CASE
            WHEN train_mean IS NULL THEN NULL
            WHEN predictor = 'log_mean' THEN log_mean
            WHEN predictor = 'moving_average' AND moving_average <> -1 THEN moving_average
            ELSE train_mean
        END - target_runtime AS error
    FROM wanted LEFT JOIN (FROM pooled WHERE split = 'test') USING (segment) LEFT JOIN means USING (segment)
)
SELECT predictor, segment, count(target_runtime) AS n_test,
    if(
        count(DISTINCT target_runtime) = 1,
        (avg(error * error) = 0)::DOUBLE,
        1 - avg(error * error) / var_pop(target_runtime)
    ) AS r2,
    sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM errors
GROUP BY ALL
