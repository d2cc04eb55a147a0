-- uses: feature_table
WITH jobs AS (
    SELECT row_sha2, max(start_time_gmt::DATE) OVER () AS split_date,
        if(queue_name IN ('shortq', 'mediumq'), queue_name, 'batchq') AS segment,
        job_description, user_name, queue_name, start_time_gmt, finish_time_gmt, target_runtime
    FROM feature_table
)
SELECT 'train' AS split, * FROM jobs WHERE finish_time_gmt::DATE < split_date
UNION ALL
SELECT 'test', * FROM jobs WHERE start_time_gmt::DATE = split_date
