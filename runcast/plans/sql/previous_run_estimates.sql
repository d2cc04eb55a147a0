WITH runs AS (
    SELECT DISTINCT row_sha2, user_name, queue_name, job_run_time, submit_time_gmt, finish_time_gmt
    FROM job_runs
    WHERE job_exit_status = 'DONE' AND user_name IS NOT NULL AND queue_name IS NOT NULL
        AND job_run_time IS NOT NULL AND finish_time_gmt >= submit_time_gmt
),
history AS (
    SELECT r.row_sha2, r.user_name, r.queue_name, r.job_run_time, count(e.row_sha2) AS n_earlier,
        max_by(e.job_run_time, (e.finish_time_gmt, e.row_sha2), 2) AS last_two
    FROM runs r
    LEFT JOIN runs e
        ON e.user_name = r.user_name AND e.queue_name = r.queue_name AND e.finish_time_gmt < r.submit_time_gmt
    GROUP BY ALL
)
SELECT * EXCLUDE (last_two), last_two[1] AS last_runtime, list_avg(last_two) AS estimated_runtime FROM history
