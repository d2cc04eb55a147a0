SELECT time_bucket(INTERVAL 30 MINUTE, submit_time_gmt) AS submit_slot, cluster_name, queue_name, count(*) AS n_runs,
    sum(coalesce(num_slots, 1))::BIGINT AS n_slots,
    coalesce(sum(mem_req) FILTER (NOT isnan(mem_req)), 0) AS mem_requested
FROM (SELECT DISTINCT * FROM job_runs)
WHERE submit_time_gmt IS NOT NULL
GROUP BY ALL
