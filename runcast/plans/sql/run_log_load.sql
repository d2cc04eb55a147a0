WITH runs AS (
    SELECT make_date(year, month, day) AS log_date, row_sha2, job_run_time,
        (job_run_time >= 0 AND finish_time_gmt >= start_time_gmt) IS TRUE AS good, count(*) AS copies
    FROM job_runs
    GROUP BY ALL
)
SELECT log_date, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_repeats,
    count(*) FILTER (NOT good) AS n_quarantined, count(*) FILTER (good) AS n_stored,
    coalesce(sum(job_run_time) FILTER (good), 0)::BIGINT AS run_seconds
FROM runs
GROUP BY log_date
